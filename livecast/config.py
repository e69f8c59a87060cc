"""Default parameters of the collector's rules.

Every job takes these as keyword arguments; the values here are the
defaults the collector used.
"""

# ID of the "VTuber" tag in the broadcast directory the tables come from.
TARGET_TAG_ID = "6f1c2a9e-0b7d-4c3e-9a51-2e8d4b7c1f03"

# The tag word; a whole tag equal to it, ignoring case, marks a broadcast.
TAG_WORD = "vtuber"

# A broadcast has ended once this many further polls have missed it.
MISSED_POLLS = 5

# Step of the concurrency time axis, in seconds.
GRID_STEP_S = 300

# Archives must be strictly longer than this to count (seconds).
MIN_ARCHIVE_S = 900

# The two collector generations stored side by side.
COHORT_OLD = "tagIds"
COHORT_NEW = "tagIds_tags"

# Text form of every timestamp the collector writes (UTC): the pattern used
# to write it, and the pattern used to read it, where X reads the trailing
# Z as a zero UTC offset whatever the session time zone.
UTC_TEXT_FORMAT = "yyyy-MM-dd'T'HH:mm:ss'Z'"
UTC_PARSE_FORMAT = "yyyy-MM-dd'T'HH:mm:ssX"
