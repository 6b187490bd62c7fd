"""The user, vehicle, route and time dimensions."""
