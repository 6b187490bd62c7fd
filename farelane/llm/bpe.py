"""Byte-pair encoding (BPE) with a backtracking encoder and an offset-table decoder.

A token sequence is the BPE encoding of its text if and only if every adjacent pair re-encodes to itself, so
the encoder never replays merges. It takes the longest token that an Aho-Corasick automaton matches at the
current position, checks that it is compatible with the previous token, and otherwise falls back to a
shorter one. No position is entered twice, so the runtime is linear even on a million-character word
(van Antwerpen and Neubeck, "So many tokens, so little time", 2024).
"""

import json
import math
import re
import struct
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from farelane.llm.arrays import SPACE, Strings
from farelane.llm.batches import valid_utf8_text, with_arrow_columns

_TOKEN_ID_DTYPE = np.dtype("<u4")
_NO_TOKEN = -1
# Sentinel for the vocabulary's end-of-word suffix; the byte-level alphabet never uses this character.
_WORD_END = "\x01"
_LATIN_LETTERS = [letter for letter in map(chr, range(0x250)) if letter.isalpha()]
# Approximate per-task entry limit for each of the chunk and token pair caches.
_CACHE_SIZE = 1 << 18
# Each distinct word is looked up once per slice, so larger slices than usual are more efficient.
_SLICE_BYTES = 1 << 21


class TokenPairCache(dict):
    """Cache of whether two tokens can be adjacent. Populated lazily and cleared when full."""

    def __init__(self, merges: list[tuple[int, int, int]], size: int):
        self.merge_ranks = {
            (left, right): rank for rank, (left, right, _) in enumerate(merges)
        }
        # For each token: (rank, left, right) of the merge that produces it.
        self.origins = [(-1, _NO_TOKEN, _NO_TOKEN)] * size

    def __missing__(self, pair: tuple[int, int]) -> bool:
        if len(self) >= _CACHE_SIZE:
            self.clear()
        is_compatible = self[pair] = self.stay_apart(*pair)
        return is_compatible

    def stay_apart(self, left: int, right: int, rank_limit: float = math.inf) -> bool:
        """Check that no merge crosses the boundary between two tokens by undoing their merges in reverse order."""
        while self.merge_ranks.get((left, right), rank_limit) >= rank_limit:
            (left_rank, _, left_end), (right_rank, right_start, _) = (
                self.origins[left],
                self.origins[right],
            )
            if left_rank > right_rank:
                rank_limit, left = left_rank, left_end
            elif right_rank >= 0:
                # When the same merge applies at two positions, the leftmost is applied first.
                rank_limit, right = right_rank + 1, right_start
            else:
                return True
        return False


def _build_char_to_byte_map() -> dict[str, int]:
    """Map each byte-level alphabet character to its byte. Unprintable bytes use code points above U+00FF."""
    remapped = [
        byte for byte in range(256) if byte == SPACE or not chr(byte).isprintable()
    ]
    return {
        chr(256 + remapped.index(byte) if byte in remapped else byte): byte
        for byte in range(256)
    }


class BacktrackingEncoder:
    """Single-word encoder built from the alphabet's token ids and (left, right, merged) merges in rank order."""

    def __init__(
        self, alphabet: dict[str, int], merges: list[tuple[int, int, int]], size: int
    ):
        self._compatible = TokenPairCache(merges, size)
        id_to_text = {token: symbol for symbol, token in alphabet.items()}
        known_ids = set(id_to_text)
        for rank, (left, right, merged) in enumerate(merges):
            if not {left, right} <= known_ids:
                raise ValueError("a merge uses a token that no earlier merge makes")
            known_ids.add(merged)
            # A token is unreachable if its own text does not encode to it.
            if (
                left in id_to_text
                and right in id_to_text
                and self._compatible.stay_apart(left, right, rank)
            ):
                id_to_text[merged] = id_to_text[left] + id_to_text[right]
                self._compatible.origins[merged] = (rank, left, right)

        text_to_id = {text: token for token, text in id_to_text.items()}
        self._lengths = [0] * size
        self._shorter = [_NO_TOKEN] * size
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for text, token in text_to_id.items():
            self._automaton.add_word(text, token)
            self._lengths[token] = len(text)
            prefixes = (text[:end] for end in range(len(text) - 1, 0, -1))
            self._shorter[token] = next(
                (text_to_id[prefix] for prefix in prefixes if prefix in text_to_id),
                _NO_TOKEN,
            )
        self._automaton.make_automaton()

    def encode(self, word: str) -> list[int]:
        lengths = self._lengths
        shorter = self._shorter
        compatible = self._compatible
        size = len(word)
        longest_match = [_NO_TOKEN] * (size + 1)
        for end_index, token in self._automaton.iter(word):
            longest_match[end_index + 1 - lengths[token]] = token

        tokens, position, token = [], 0, longest_match[0]
        while position < size:
            if token == _NO_TOKEN:
                position -= lengths[tokens[-1]]
                token = shorter[tokens.pop()]
            elif not tokens or compatible[tokens[-1], token]:
                tokens.append(token)
                position += lengths[token]
                token = longest_match[position]
            else:
                token = shorter[token]
        return tokens


class Codec:
    """Byte-level BPE tokenizer loaded from a ``tokenizers`` JSON file, with an optional end-of-word suffix.

    The library is only used for normalisation and pre-tokenization, so that its Unicode tables apply. Special
    tokens in the input are recognised but never added, and there is no truncation or padding. The data sent to
    each task is bounded by the file size.
    """

    def __init__(self, path: str):
        tokenizer = Tokenizer.from_str(Path(path).read_text(encoding="utf-8"))
        config = json.loads(tokenizer.to_str())
        _validate_config(config)
        model = config["model"]
        vocab = tokenizer.get_vocab()
        size = max(vocab.values()) + 1
        char_to_byte = _build_char_to_byte_map()

        suffix = model["end_of_word_suffix"] or ""
        self._word_end = _WORD_END if suffix else ""
        alphabet = {symbol: vocab[symbol] for symbol in char_to_byte}
        alphabet |= {
            symbol + self._word_end: vocab[symbol + suffix] for symbol in char_to_byte
        }
        merges = [
            (vocab[left], vocab[right], vocab[left + right])
            for left, right in model["merges"]
        ]
        self._encoder = BacktrackingEncoder(alphabet, merges, size)
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        self._specials = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(self._specials, key=len, reverse=True)
        self._special_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._chunks: dict[str, bytes] = {}

        # Fast path: most chunks are a space plus Latin letters, so precompute the library's output per letter.
        probes = {letter: self._words(f"a{letter}a") for letter in _LATIN_LETTERS}
        self._respelling = {
            ord(letter): words[0][1:-1]
            for letter, words in probes.items()
            if len(words) == 1
        }
        letters = "".join(map(chr, self._respelling))
        space_probe = self._words(" a")
        self._plain_word = re.compile(
            f" [{letters}]+" if letters and len(space_probe) == 1 else "(?!)"
        )
        self._respelling[SPACE] = space_probe[0][:-1]

        # Without a decoder, the library joins the raw token strings with spaces.
        self._decodes_bytes = config["decoder"] is not None
        texts = [b""] * size
        for token, idx in vocab.items():
            if not self._decodes_bytes:
                texts[idx] = f"{token} ".encode()
            else:
                texts[idx] = (
                    bytes(map(char_to_byte.get, token))
                    if set(token) <= char_to_byte.keys()
                    else token.encode()
                )
        self._texts = Strings.of(pa.array(texts))

    def encode(self, texts: pa.Array) -> Strings:
        """Encode each text to token ids packed as little-endian 32-bit integers."""
        strings = Strings.of(texts)
        chunk_offsets = _chunk_offsets(strings)
        chunks = (
            Strings(strings.data, chunk_offsets)
            .to_arrow()
            .view(pa.large_string())
            .dictionary_encode()
        )
        if len(cache := self._chunks) >= _CACHE_SIZE:
            cache.clear()
        unique_chunks = chunks.dictionary.to_numpy(zero_copy_only=False)
        encodings = [
            cache.get(chunk) or cache.setdefault(chunk, self._encode_chunk(chunk))
            for chunk in unique_chunks
        ]
        encoded = Strings.of(
            pa.array(encodings, pa.large_binary()).take(chunks.indices)
        )
        return Strings(
            encoded.data,
            encoded.offsets[np.searchsorted(chunk_offsets, strings.offsets)],
        )

    def decode(self, packed: Strings) -> pa.Array:
        """Decode each packed id sequence by concatenating its tokens' bytes from the offset table."""
        tokens = Strings.of(
            self._texts.to_arrow().take(packed.data.view(_TOKEN_ID_DTYPE))
        )
        texts = Strings(
            tokens.data, tokens.offsets[packed.offsets // _TOKEN_ID_DTYPE.itemsize]
        )
        if not self._decodes_bytes:
            return texts.without_last_byte().to_arrow()
        return pa.array(
            [text.decode(errors="replace") for text in texts.to_arrow().to_pylist()],
            pa.string(),
        )

    def _encode_chunk(self, chunk: str) -> bytes:
        if self._plain_word.fullmatch(chunk):
            ids = self._encoder.encode(
                chunk.translate(self._respelling) + self._word_end
            )
        else:
            ids = [
                token
                for part in self._special_pattern.split(chunk)
                for token in self._encode_part(part)
            ]
        return struct.pack(f"<{len(ids)}I", *ids)

    def _encode_part(self, part: str) -> list[int]:
        if part in self._specials:
            return [self._specials[part]]
        return [
            token
            for word in self._words(part)
            for token in self._encoder.encode(word + self._word_end)
        ]

    def _words(self, text: str) -> list[str]:
        """Normalise and pre-tokenize text into words in the byte-level alphabet."""
        normalized = self._normalizer.normalize_str(text) if self._normalizer else text
        return [word for word, _ in self._splitter.pre_tokenize_str(normalized)]


def _validate_config(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    last_step = pre_tokenizer.get("pretokenizers", [pre_tokenizer])[-1]
    unsupported_token_options = ("single_word", "lstrip", "rstrip", "normalized")
    if (
        model["type"] != "BPE"
        or any(
            model[option]
            for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
        )
        or last_step.get("type") != "ByteLevel"
        or last_step["add_prefix_space"]
        or (config["decoder"] or last_step)["type"] != "ByteLevel"
        or any(
            token[option]
            for token in config["added_tokens"]
            for option in unsupported_token_options
        )
        or not all(
            re.fullmatch(r"<[^ .,]+>", token["content"])
            for token in config["added_tokens"]
        )
    ):
        raise ValueError("only plain byte-level BPE tokenizers are supported")


def _chunk_offsets(texts: Strings) -> np.ndarray:
    """Return offsets that split texts into frequently repeated chunks without changing their tokenization.

    Splits fall between a visible character and a space, and between an ASCII letter and a comma or full stop.
    All two-byte characters from U+00C0 up are visible; text is never split after a longer character.
    """
    prev2 = texts.data[:-2]
    prev = texts.data[1:-1]
    curr = texts.data[2:]
    is_visible = (prev - np.uint8(0x21) <= 0x7E - 0x21) | (
        prev2 - np.uint8(0xC3) <= 0xDF - 0xC3
    )
    is_letter = (prev | np.uint8(0x20)) - np.uint8(ord("a")) < 26
    is_boundary = np.zeros(len(texts.data) + 1, bool)
    is_boundary[2:-1] = is_visible & (curr == SPACE) | is_letter & (
        (curr == ord(",")) | (curr == ord("."))
    )
    is_boundary[texts.offsets] = True
    return np.flatnonzero(is_boundary)


def encode(
    docs: DataFrame, codec: Codec, packed: bool = False, decoded: bool = False
) -> DataFrame:
    """Tokenize each text and add ``token_ids`` and ``n_tokens`` columns, without a shuffle.

    The ids are an array or, if ``packed`` is set, little-endian unsigned 32-bit integers (the training shard
    format). If ``decoded`` is set, the same pass also decodes them into ``decoded_text``.

    Null or empty text yields no tokens, and long text is never truncated. Rows are processed independently, so
    duplicates and null ids have no effect. Existing columns are preserved unless an output has the same name.
    """

    def encode_batch(texts: pa.Array) -> list:
        ids = codec.encode(texts)
        id_lists = pa.ListArray.from_arrays(
            ids.offsets // _TOKEN_ID_DTYPE.itemsize, ids.data.view("<i4")
        )
        columns = [
            ids.to_arrow() if packed else id_lists,
            ids.sizes // _TOKEN_ID_DTYPE.itemsize,
        ]
        return [*columns, codec.decode(ids)] if decoded else columns

    output_schema = f"token_ids {'binary' if packed else 'array<int>'}, n_tokens bigint"
    output_schema += ", decoded_text string" if decoded else ""
    return with_arrow_columns(
        docs, encode_batch, [valid_utf8_text()], output_schema, _SLICE_BYTES
    )


def decode(df: DataFrame, codec: Codec) -> DataFrame:
    """Decode array or packed ``token_ids`` into a ``decoded_text`` column, keeping special tokens.

    Null or empty ``token_ids`` decode to an empty string. A null or out-of-vocabulary id raises an error.
    """

    def decode_batch(ids: pa.Array) -> list:
        if not pa.types.is_list(ids.type):
            return [codec.decode(Strings.of(ids))]
        id_lists = ids.fill_null([])
        offsets = id_lists.offsets.to_numpy().astype(np.int64)
        data = id_lists.flatten().to_numpy().astype(_TOKEN_ID_DTYPE).view(np.uint8)
        return [
            codec.decode(
                Strings(data, (offsets - offsets[0]) * _TOKEN_ID_DTYPE.itemsize)
            )
        ]

    return with_arrow_columns(
        df, decode_batch, ["token_ids"], "decoded_text string", _SLICE_BYTES
    )
