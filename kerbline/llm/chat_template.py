"""A chat template built from column expressions, with escaping to prevent control string injection."""

import operator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """Formats a turn as `opening`, its role, `separator`, its text and `closing`.

    Roles and texts are escaped by inserting a backslash after the first character of each control string and doubling
    existing backslashes. `reserved` lists additional control strings, such as the special tokens of other templates.
    """

    opening: str = "<|turn|>"
    separator: str = "<|text|>"
    closing: str = "</s>"
    reserved: tuple[str, ...] = ("<s>", "[INST]", "[/INST]", "<|endoftext|>")
    trained_role: str = "assistant"

    def __post_init__(self) -> None:
        if any(len(control) < 2 or "\\" in control for control in self.control_strings):
            raise ValueError(
                "A control string needs two characters or more, and no backslash"
            )

    @property
    def control_strings(self) -> tuple[str, ...]:
        """The delimiters and reserved strings that must be escaped."""
        return self.opening, self.separator, self.closing, *self.reserved

    def escape(self, text: Column) -> Column:
        """The text without any control string; null becomes empty."""
        patterns = (
            rf"\Q{control[0]}\E(?=\Q{control[1:]}\E)"
            for control in self.control_strings
        )
        text = F.coalesce(text, F.lit(""))
        special_chars = sorted(
            {"\\", *(control[0] for control in self.control_strings)}
        )
        # Few texts contain any special character, and checking for them is much faster than running the regex.
        escaped = F.regexp_replace(text, "|".join([r"\\", *patterns]), r"$0\\")
        return F.when(
            reduce(operator.or_, map(text.contains, special_chars)), escaped
        ).otherwise(text)

    def unescape(self, text: Column) -> Column:
        """Reverse the escaping applied by `escape`."""
        return F.regexp_replace(text, r"(?s)\\(.)", "$1")

    def header(self, role: Column) -> Column:
        """Build the header that precedes a turn's text."""
        return F.concat(F.lit(self.opening), self.escape(role), F.lit(self.separator))

    def parse(self, formatted: Column) -> list[Column]:
        """Parse a formatted turn into unescaped `role` and `text` columns."""
        header = F.substring_index(formatted, self.separator, 1)
        text_start = F.length(header) + len(self.separator) + 1
        role = F.substr(header, F.lit(len(self.opening) + 1))
        text = F.substr(
            formatted,
            text_start,
            F.length(formatted) - len(self.closing) - text_start + 1,
        )
        return [self.unescape(role).alias("role"), self.unescape(text).alias("text")]
