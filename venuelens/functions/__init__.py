"""Column helpers shared by the operators."""

from venuelens.functions.text import (
    char_length,
    clean_text,
    drop_stop_words,
    english_stop_words,
    letters_only,
    split_words,
    strip_newlines,
    tokens,
    trim_space,
)
from venuelens.functions.values import (
    categories_text,
    city_key,
    is_restaurant,
    parse_ymd,
    post_clean_text,
    post_mention,
    post_review_text,
    round_stars,
    sentiment_label,
    slot_day,
    slot_hour,
    valid_slot,
)

__all__ = [
    "categories_text", "char_length", "city_key", "clean_text", "drop_stop_words",
    "english_stop_words", "is_restaurant", "letters_only", "parse_ymd",
    "post_clean_text", "post_mention", "post_review_text", "round_stars",
    "sentiment_label", "slot_day", "slot_hour", "split_words", "strip_newlines",
    "tokens", "trim_space", "valid_slot",
]
