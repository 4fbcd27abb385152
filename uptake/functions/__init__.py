"""Column expressions shared by the operators; all run inside the JVM."""

from uptake.functions.columns import (
    TS_PATTERN, encode_payload, format_ts, is_release_tag, like_pattern,
    parse_ts, regex_is_valid, release_version, topic_for,
)
from uptake.functions.json import (
    counter_status, counter_value, is_json_array, is_json_object, json_kind,
    parse_body,
)
