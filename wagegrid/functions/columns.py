"""Column expressions shared by the jobs.

Every function takes and returns a ``Column`` built from ``pyspark.sql.functions`` so the
work stays inside the JVM and whole-stage code generation. Nothing here raises on bad
input under ANSI mode: parsing goes through ``try_cast`` or a validating pattern.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Characters a JVM ``String.trim`` removes: every code point up to U+0020, tabs and line
# breaks included. ``F.trim`` removes only the space character.
_CONTROL_EDGES = r"^[\x00-\x20]+|[\x00-\x20]+$"

# A plain decimal number, optionally signed, with an optional exponent ("1e3", "-0.5",
# ".5", "12."). Excludes NaN, Infinity, thousands separators and type suffixes.
DECIMAL_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"
INTEGER_PATTERN = r"^[+-]?\d+$"

# Factors that turn a pay-period amount into annual pay.
PAY_PERIOD_FACTORS = {"YEARLY": 1, "MONTHLY": 12, "BIWEEKLY": 26, "WEEKLY": 52, "HOURLY": 2080}

# Salary tier boundaries: Low below the first, Mid below the second, High otherwise.
TIER_BOUNDS = (60000.0, 100000.0)

UNKNOWN = "Unknown"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def jvm_trim(c: ColumnOrName) -> Column:
    """Trim leading and trailing characters up to U+0020 (spaces, tabs, line breaks)."""
    return F.regexp_replace(_col(c), _CONTROL_EDGES, "")


def default_if_blank(c: ColumnOrName, default: str = UNKNOWN) -> Column:
    """Trimmed text; NULL, empty or all-blank gives ``default``."""
    return F.coalesce(F.nullif(jvm_trim(c), F.lit("")), F.lit(default))


def double_or_zero(c: ColumnOrName) -> Column:
    """The value as a double; NULL or unparseable text gives 0.0."""
    return F.coalesce(_col(c).try_cast("double"), F.lit(0.0))


def clean_experience(c: ColumnOrName) -> Column:
    """Experience level with blanks and stray flag values ("0.0", "1.0") read as Unknown."""
    level = default_if_blank(c)
    return F.when(level.isin("0.0", "1.0"), F.lit(UNKNOWN)).otherwise(level)


def salary_tier(salary: ColumnOrName, bounds: tuple[float, float] = TIER_BOUNDS) -> Column:
    """'Low' below bounds[0], 'Mid' below bounds[1], else 'High'.

    Expects a non-NULL salary (apply ``double_or_zero`` first); NaN compares above every
    number in Spark, so it lands in 'High'.
    """
    s = _col(salary)
    low, high = bounds
    return F.when(s < F.lit(low), "Low").when(s < F.lit(high), "Mid").otherwise("High")


def strip_quotes(c: ColumnOrName) -> Column:
    """Remove every double quote, then trim JVM-style."""
    return jvm_trim(F.translate(_col(c), '"', ""))


def preview_list(arr: ColumnOrName, n: int = 3, width: int = 25, sep: str = " | ") -> Column:
    """First ``n`` items of an array, each cut to ``width`` characters, joined by ``sep``."""
    head = F.slice(_col(arr), 1, n)
    return F.array_join(F.transform(head, lambda x: F.substring(x, 1, width)), sep)


def round_money(c: ColumnOrName, scale: int = 2) -> Column:
    """Round half up to ``scale`` places (Spark's ``round`` is half-up)."""
    return F.round(_col(c), scale)


def format_amount(c: ColumnOrName, fmt: str = "%.2f") -> Column:
    """printf-style formatting; ``%.2f`` rounds half up like ``String.format``."""
    return F.format_string(fmt, _col(c))


def percent_of(part: ColumnOrName, total: ColumnOrName) -> Column:
    """part / total * 100, or 0.0 when the total is zero or NULL."""
    return F.coalesce(F.try_divide(_col(part), _col(total)) * F.lit(100.0), F.lit(0.0))


# Valid range of Spark timestamps, in epoch milliseconds (0001-01-01 .. 9999-12-31).
_MIN_EPOCH_MS = -62135596800000.0
_MAX_EPOCH_MS = 253402300799999.0


def epoch_ms_to_timestamp(c: ColumnOrName) -> Column:
    """Epoch milliseconds (a double) as a timestamp, truncated to whole milliseconds.

    NULL, NaN, infinities and values outside the timestamp range give NULL.
    """
    ms = _col(c)
    in_range = (~F.isnan(ms)) & (ms >= F.lit(_MIN_EPOCH_MS)) & (ms <= F.lit(_MAX_EPOCH_MS))
    return F.when(in_range, F.timestamp_millis(ms.try_cast("long")))


def epoch_ms_to_utc_date(c: ColumnOrName) -> Column:
    """The UTC calendar date of an epoch-millisecond value, independent of session zone."""
    ms = _col(c)
    in_range = (~F.isnan(ms)) & (ms >= F.lit(_MIN_EPOCH_MS)) & (ms <= F.lit(_MAX_EPOCH_MS))
    days = F.floor(ms / F.lit(86400000.0)).cast("int")
    return F.when(in_range, F.date_add(F.lit("1970-01-01").cast("date"), days))


def month_key(epoch_ms: ColumnOrName) -> Column:
    """'yyyy-MM' of an epoch-millisecond value in UTC."""
    return F.date_format(epoch_ms_to_utc_date(epoch_ms), "yyyy-MM")


def split_tokens(c: ColumnOrName, sep: str = ",") -> Column:
    """Lower-cased phrases split on ``sep``, each trimmed, empty ones dropped."""
    pieces = F.split(F.lower(_col(c)), sep)
    return F.filter(F.transform(pieces, lambda x: jvm_trim(x)), lambda x: x != F.lit(""))


def extract_state(location: ColumnOrName) -> Column:
    """Second comma-separated item of a location, space-trimmed; without a comma the
    whole location, trimmed. 'Raleigh, NC' -> 'NC', 'A, B, C' -> 'B'."""
    loc = _col(location)
    return F.trim(F.coalesce(F.get(F.split(loc, ","), 1), loc))


def work_type_twin(c: ColumnOrName) -> Column:
    """The upper-case code form of a formatted work type: 'Full-time' -> 'FULL_TIME'."""
    return F.upper(F.replace(_col(c), F.lit("-"), F.lit("_")))


def parse_decimal(c: ColumnOrName) -> Column:
    """Text as a double when it is a plain decimal number ('1e3' is 1000); else NULL.

    'NaN', 'Infinity', '1,000', 'abc', '' and NULL all give NULL. Apply after trimming.
    """
    text = _col(c)
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def parse_integer(c: ColumnOrName, type_name: str = "bigint") -> Column:
    """Text as an integer of ``type_name`` when it is a plain integer in range; else NULL."""
    text = _col(c)
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast(type_name))


def annual_factor(pay_period: ColumnOrName) -> Column:
    """Multiplier turning a pay-period amount into annual pay; NULL for unknown periods."""
    p = _col(pay_period)
    expr = None
    for period, factor in PAY_PERIOD_FACTORS.items():
        expr = (F.when(p == period, F.lit(float(factor))) if expr is None
                else expr.when(p == period, F.lit(float(factor))))
    return expr
