-- What becomes of each message.
SELECT message_id, outcome FROM decoded_messages WHERE outcome <> 'accepted'
UNION ALL BY NAME
SELECT * EXCLUDE (received_at) FROM decoded_messages WHERE outcome = 'accepted'
