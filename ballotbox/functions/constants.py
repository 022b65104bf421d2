"""Fixed values of the survey that results must reproduce exactly."""

from __future__ import annotations

# The Language enum of a Vote, code to name; 0 is UNKNOWN and cannot be chosen.
LANGUAGES = {1: "ASSEMBLY", 2: "ERLANG", 3: "LISP", 4: "BASH", 5: "HASKELL"}
UNKNOWN_LANGUAGE = 0

# Verdict messages sent back for a submitted vote.
VERDICT_NO_LANGUAGE = "Pick a language."
VERDICT_BAD_AGE = "Invalid age"
VERDICT_ACCEPTED = "Thank you!"
# Verdicts of requests whose body cannot be read as a vote.
VERDICT_UNPARSEABLE = "Could not parse"
VERDICT_TOO_LARGE = "Payload too large"

# Accepted ages, inclusive.
MIN_AGE, MAX_AGE = 1, 120
# Width of an age bucket.
DECADE = 10
# Largest request body, in bytes, that is decoded at all.
MAX_PAYLOAD_BYTES = 200
# Radius factor of chart points when the viewer typed none.
DEFAULT_RADIUS_FACTOR = 15
# Store key of the live published result.
LIVE_KEY = "stats"
# Key of every record the survey server appends to the vote log.
LOG_RECORD_KEY = ""
# Topic of the vote log.
VOTE_TOPIC = "votes"
