r"""Parse CSV text stored in a string column.

Spark's CSV reader requires one layout for all files and does not expose line numbers or field
counts, which audits need. These expressions parse the dialect used by upstream senders: lines end
in LF or CRLF, blank lines and a byte-order mark are ignored, a field that starts with a double
quote is a quoted field, ``\"`` escapes a quote inside it, and multiline fields are not supported.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakeload.functions.text import count_occurrences

# Supported separators, in order of preference.
SEPARATORS = {"comma": ",", "semicolon": ";", "pipe": "|", "tab": "\t"}

_LEADING_BLANK_LINES_PATTERN = r"\A\ufeff?+(?: *+\r?\n)*+"
_FIELD_AFTER_COMMA_PATTERN = r'[,]("(?:[^"\\]++|\\"?+)*+"(?![^,])|[^,]*+)'


def is_blank(line: Column) -> Column:
    """Check whether the line is empty or contains only spaces."""
    return F.ltrim(line) == ""


def split_lines(content: Column) -> Column:
    """Split file content into lines, including blank ones, and strip line endings and the BOM."""
    text = F.when(content.startswith("\ufeff"), F.substr(content, F.lit(2))).otherwise(
        content
    )
    return F.split(F.replace(text, F.lit("\r\n"), F.lit("\n")), "\n")


def count_data_lines(content: Column) -> Column:
    """Count the non-blank lines after the header."""
    nonblank_count = F.array_size(
        F.filter(split_lines(content), lambda line: ~is_blank(line))
    )
    return F.greatest(nonblank_count - 1, F.lit(0)).cast("bigint")


def first_nonblank_line(content: Column) -> Column:
    """Return the first non-blank line, or null if there is none."""
    line = F.regexp_extract(
        content, _LEADING_BLANK_LINES_PATTERN + r"(?! *+\z)([^\n]*?)(?:\r?\n|\z)", 1
    )
    return F.nullif(line, F.lit(""))


def first_nonblank_line_number(content: Column) -> Column:
    """Return the 1-based line number of :func:`first_nonblank_line`."""
    return (
        count_occurrences(
            F.regexp_extract(content, _LEADING_BLANK_LINES_PATTERN, 0), "\n"
        )
        + 1
    )


def detect_separator(line: Column) -> Column:
    """Return the most frequent :data:`SEPARATORS` character in the line. Null stays null."""
    candidates = [
        F.struct(
            count_occurrences(line, character).alias("times"),
            F.lit(-rank).alias("preference"),
            F.lit(character).alias("character"),
        )
        for rank, character in enumerate(SEPARATORS.values())
    ]
    return F.when(line.isNotNull(), F.greatest(*candidates)["character"])


def get_separator_name(separator: Column) -> Column:
    """Look up the name of a separator character in :data:`SEPARATORS`."""
    return F.coalesce(*[F.when(separator == c, name) for name, c in SEPARATORS.items()])


def split_on_separator(line: Column, separator: Column) -> Column:
    """Split the line on one of the :data:`SEPARATORS`, even inside quoted fields."""
    return F.split(line, F.concat(F.lit("\\"), separator))


def split_raw_fields(line: Column, separator: Column | str = ",") -> Column:
    """Split the line into fields, preserving quotes and empty fields, including a trailing one.

    Pass a column as ``separator`` to use a different one of the :data:`SEPARATORS` per file.
    """
    separator = F.lit(separator)
    pattern = F.replace(F.lit(_FIELD_AFTER_COMMA_PATTERN), F.lit(","), separator)
    quote_aware_fields = F.regexp_extract_all(F.concat(separator, line), pattern, 1)
    return F.when(line.contains('"'), quote_aware_fields).otherwise(
        split_on_separator(line, separator)
    )


def unquoted(raw: Column) -> Column:
    """Unquote and unescape a field from :func:`split_raw_fields`, without trimming it."""
    is_quoted = raw.startswith('"') & raw.endswith('"') & (F.octet_length(raw) > 1)
    unescaped = F.replace(
        F.substr(raw, F.lit(2), F.length(raw) - 2), F.lit('\\"'), F.lit('"')
    )
    return F.when(is_quoted, unescaped).otherwise(raw)


def parse_fields(line: Column, separator: Column | str = ",") -> Column:
    """Parse the line into unquoted fields. Most lines have no quotes and use a plain split."""
    quote_aware_fields = F.transform(split_raw_fields(line, separator), unquoted)
    return F.when(line.contains('"'), quote_aware_fields).otherwise(
        split_on_separator(line, F.lit(separator))
    )


def get_field_at(fields: Column, index: Column) -> Column:
    """Return the field at the 0-based ``index``; null if it is empty (quoted or not) or missing."""
    value = F.get(fields, index)
    return F.when(value != "", value)


def parse_header(header: Column, separator: Column | str = ",") -> Column:
    """Parse the header into trimmed, lowercase column names."""
    return F.transform(
        split_raw_fields(header, separator), lambda raw: F.lower(F.trim(unquoted(raw)))
    )


def find_column_index(names: Column, name: Column | str) -> Column:
    """Return the 0-based index of the first occurrence of ``name`` in ``names``, or -1."""
    return F.array_position(names, name).cast("int") - 1
