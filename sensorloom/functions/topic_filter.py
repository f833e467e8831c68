"""MQTT topic filters."""

from pyspark.sql import Column
from pyspark.sql.functions import get, size, split


def matches_filter(topic: Column, topic_filter: str) -> Column:
    """Match ``topic`` against a filter. ``+`` matches one level; a trailing ``#``, its parent and all sublevels."""
    filter_levels = topic_filter.split("/")
    is_multi_level = filter_levels[-1] == "#"
    if is_multi_level:
        filter_levels.pop()
    if any("#" in level or ("+" in level and level != "+") for level in filter_levels):
        raise ValueError(
            f"In {topic_filter!r}, a wildcard must fill its level and '#' must come last."
        )

    topic_levels = split(topic, "/")
    matches = (
        size(topic_levels) >= len(filter_levels)
        if is_multi_level
        else size(topic_levels) == len(filter_levels)
    )
    for index, level in enumerate(filter_levels):
        if level != "+":
            matches &= get(topic_levels, index) == level
    if topic_filter.startswith(("+", "#")):
        # Topics starting with '$' are reserved for the broker and do not match a leading wildcard.
        matches &= ~topic.startswith("$")
    return matches
