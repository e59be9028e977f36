"""Delivered export files held as raw lines: header checks and tab-separated parsing.

Input is a table of (file_name, line_no, line). Line 1 of a file is its header. A field
that starts with a double quote runs to its closing quote, may hold tabs and reads a
doubled quote as one; quotes elsewhere are literal. Parsing is native regular
expressions, so every task handles its own lines and a file of any size is spread over
many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lasttouch.config import REQUIRED_COLUMNS
from lasttouch.session import broadcast_if_small

# One field, preceded by its tab: a quoted field (to its closing quote, then anything up
# to the next tab) or a bare run of non-tab characters.
FIELD_PATTERN = '\t("(?:[^"]++|"")*+"?[^\t]*|[^\t]*)'
# A quoted field: group 1 the quoted text, group 2 what follows the closing quote.
QUOTED_PATTERN = '(?s)^"((?:[^"]++|"")*+)"?(.*)$'
# One record of a whole file, with its line feed if it has one: fields as above, line breaks
# inside quotes included.
_RECORD_FIELD = '(?:"(?:[^"]++|"")*+"?[^\t\n]*+|[^\t\n]*+)'
RECORD_PATTERN = f"({_RECORD_FIELD}(?:\t{_RECORD_FIELD})*+)(?:\n|\\z)"
# Headers kept in one broadcast table when there are at most this many files.
MAX_BROADCAST_FILES = 200_000


class MissingColumnsError(ValueError):
    """A hit file's header lacks required columns; ``missing`` names them."""

    def __init__(self, missing: list[str], where: str = "input"):
        self.missing = sorted(missing)
        super().__init__(f"{where} is missing required columns: {', '.join(self.missing)}")


def _without_cr(line: Column) -> Column:
    return F.regexp_replace(line, r"\r\z", "")


def split_fields(line: Column) -> Column:
    """Raw fields of one line, quotes still in place."""
    return F.regexp_extract_all(F.concat(F.lit("\t"), line), F.lit(FIELD_PATTERN), 1)


def unquote(field: Column) -> Column:
    """Field value: quoted fields lose their quotes and read ``""`` as ``"``; an empty
    field is NULL."""
    inner = F.regexp_replace(F.regexp_extract(field, QUOTED_PATTERN, 1), '""', '"')
    value = F.when(field.startswith('"'), F.concat(inner, F.regexp_extract(field, QUOTED_PATTERN, 2))).otherwise(field)
    return F.nullif(value, F.lit(""))


def file_records(files: DataFrame) -> DataFrame:
    """The records of whole files given as (file_no, file_name, content): file_no,
    file_name, line_no (1 is the header) and line. Empty records are left out before
    counting, and each record loses one trailing carriage return."""
    records = F.regexp_extract_all("content", F.lit(RECORD_PATTERN), F.lit(1))
    kept = F.filter(F.transform(records, _without_cr), lambda r: r != "")
    found = files.select("file_no", "file_name", F.posexplode(kept).alias("pos", "line"))
    return found.select("file_no", "file_name", (F.col("pos") + 1).cast("bigint").alias("line_no"), "line")


# Record numbers take the lower part of a delivered record's place.
RECORDS_PER_FILE = 1 << 32
PLACE_TYPE = "decimal(38,0)"


def hits_of_records(records: DataFrame) -> DataFrame:
    """The hits of ``file_records``, each file read by its own header: hit_seq, seq_bucket
    (file_no), file_name and the required columns. hit_seq orders all records by file and
    place: file_no times RECORDS_PER_FILE plus the record's number after the header. Files
    that lack a required column give no rows."""
    rows = scan_hits_tsv(records, keep=("file_no",))
    seq = F.col("file_no").cast("decimal(20,0)") * F.lit(RECORDS_PER_FILE).cast("decimal(17,0)") + F.col("line_no") - 1
    return rows.select(seq.cast(PLACE_TYPE).alias("hit_seq"), F.col("file_no").alias("seq_bucket"), "file_name", *REQUIRED_COLUMNS)


def headers(lines: DataFrame) -> DataFrame:
    """Per file: header names, read from line 1 as fields are."""
    return lines.filter(F.col("line_no") == 1).select(
        "file_name", F.transform(split_fields(_without_cr(F.col("line"))), unquote).alias("header")
    )


def validate_columns(lines: DataFrame, required: tuple[str, ...] = REQUIRED_COLUMNS) -> DataFrame:
    """Per file: the required names its header lacks (sorted, case-sensitive) and valid."""
    need = F.array(*[F.lit(c) for c in required])
    return headers(lines).select(
        "file_name",
        F.array_sort(F.array_except(need, F.col("header"))).alias("missing_columns"),
    ).withColumn("valid", F.size("missing_columns") == 0)


def require_valid(checks: DataFrame) -> None:
    """Raise MissingColumnsError naming the missing columns of the first invalid file."""
    bad = checks.filter(~F.col("valid")).orderBy("file_name").limit(1).collect()
    if bad:
        raise MissingColumnsError(list(bad[0]["missing_columns"]), where=bad[0]["file_name"])


def scan_hits_tsv(
    lines: DataFrame, required: tuple[str, ...] = REQUIRED_COLUMNS, keep: tuple[str, ...] = (), optional: tuple[str, ...] = ()
) -> DataFrame:
    """Rows of every valid file: (file_name, line_no, required columns as text), the columns
    of ``lines`` named in ``keep``, and ``optional`` ones, NULL in files without them. Where
    a header repeats a name, its last column counts.

    Files failing the header check give no rows. Data lines lose one trailing CR; empty
    lines are skipped; missing trailing fields are NULL and surplus fields ignored.
    """
    checked = validate_columns(lines, required).filter("valid").join(headers(lines), "file_name")
    names = (*required, *optional)
    last = lambda c: F.size("header") + 1 - F.nullif(F.array_position(F.reverse("header"), c), F.lit(0))
    positions = checked.select("file_name", *[last(c).cast("int").alias(f"_pos_{c}") for c in names])
    data = (
        lines.filter(F.col("line_no") > 1)
        .select("file_name", "line_no", *keep, _without_cr(F.col("line")).alias("line"))
        .filter(F.col("line") != "")
    )
    joined = data.join(broadcast_if_small(positions, MAX_BROADCAST_FILES), "file_name")
    parsed = joined.withColumn("_fields", split_fields(F.col("line")))
    return parsed.select(
        "file_name",
        "line_no",
        *keep,
        *[unquote(F.get("_fields", F.col(f"_pos_{c}") - 1)).alias(c) for c in names],
    )
