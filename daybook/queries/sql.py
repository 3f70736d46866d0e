"""Feed processing rules in DuckDB SQL, shared by the `..._SQL` constants in this package.

Relations are passed and returned as FROM clause items: a table name or a parenthesized subquery.
"""

from datetime import date

from daybook.dates import DateRange
from daybook.queries.dataset import PERIOD, WINDOW
from daybook.schema import FEED_COLUMNS

COLUMNS = ", ".join(FEED_COLUMNS)
NEWEST_VERSION_FIRST = """ingested_at DESC NULLS LAST, source_file DESC NULLS LAST,
    order_id DESC NULLS LAST, customer_id DESC NULLS LAST, status DESC NULLS LAST,
    amount DESC NULLS LAST, business_date DESC NULLS LAST"""
NEWEST_EVENT_FIRST = "ingested_at DESC NULLS LAST, event_id DESC NULLS LAST"
EXACT_SUM = "sum(CAST(amount AS DECIMAL(38, 8)))::DOUBLE"
ORDER_TIMELINE_WINDOW = (
    "(PARTITION BY order_id ORDER BY ingested_at, event_id NULLS FIRST)"
)


def to_date(expr: str) -> str:
    """Return SQL that strictly parses a date, yielding NULL for invalid input."""
    return _strict_cast(expr, r"\d{4}-\d\d-\d\d", "DATE")


def to_timestamp(expr: str) -> str:
    """Return SQL that strictly parses a timestamp, yielding NULL for invalid input."""
    return _strict_cast(
        expr, r"\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d", "TIMESTAMP"
    )


def _strict_cast(expr: str, pattern: str, sql_type: str) -> str:
    expr = f"trim({expr}, ' ')"
    return f"""CASE WHEN regexp_full_match({expr}, '{pattern}') AND {expr} NOT LIKE '0000%'
        THEN TRY_CAST({expr} AS {sql_type}) END"""


def to_integer(expr: str) -> str:
    """Return SQL that parses a 64-bit integer, yielding NULL for invalid input or overflow."""
    return rf"TRY_CAST(regexp_extract({expr}, '^-?\d+$') AS BIGINT)"


def to_number(expr: str, *, exponent: bool) -> str:
    """Return SQL that parses a finite decimal number, yielding NULL for invalid input."""
    pattern = r"^-?\d+(\.\d+)?([eE][+-]?\d+)?$" if exponent else r"^-?\d+(\.\d+)?$"
    cast_expr = f"TRY_CAST(regexp_extract({expr}, '{pattern}') AS DOUBLE)"
    return f"if(isfinite({cast_expr}), {cast_expr}, NULL)"


def in_date_range(date_expr: str, date_range: DateRange) -> str:
    """Return a SQL predicate that checks whether a date is within an inclusive range."""
    return (
        f"({date_expr} BETWEEN DATE '{date_range.first}' AND DATE '{date_range.last}')"
    )


def total(amount_expr: str = "amount") -> str:
    """Return SQL that sums amounts and rounds the result to cents."""
    return f"round(sum(CAST({amount_expr} AS DECIMAL(38, 8))), 2)::DOUBLE"


def cast_feed(relation: str) -> str:
    """Return a subquery that casts raw feed rows to the typed schema."""
    return f"""(SELECT * REPLACE (if(isfinite(amount), amount, NULL) AS amount,
        {to_date("business_date")} AS business_date,
        {to_timestamp("ingested_at")} AS ingested_at) FROM {relation})"""


def before(cutoff_date: date) -> str:
    """Return a subquery for the `feed` rows ingested before `cutoff_date`."""
    return f"(SELECT * FROM feed WHERE ingested_at < DATE '{cutoff_date}')"


def events(relation: str, per: str = "") -> str:
    """Return a subquery that deduplicates events, keeping the latest version of each.

    `per` lists leading partition keys, each followed by a comma.
    """
    return f"""(SELECT * FROM {relation} QUALIFY row_number() OVER (
        PARTITION BY {per} event_id ORDER BY {NEWEST_VERSION_FIRST}) = 1)"""


def select_latest_orders(relation: str, per: str = "") -> str:
    """Return a subquery for the latest state per order and business date in typed feed rows."""
    return f"""(SELECT * FROM {events(relation, per)} QUALIFY row_number() OVER (
        PARTITION BY {per} order_id, business_date ORDER BY {NEWEST_EVENT_FIRST}) = 1)"""


def summary(relation: str, per: str = "") -> str:
    """Return a subquery that deduplicates and aggregates typed rows into valid summary rows."""
    return summarize_orders(select_latest_orders(relation, per), per)


def summarize_orders(relation: str, per: str = "") -> str:
    """Return a subquery that aggregates the latest order states into valid summary rows."""
    return f"""(SELECT {per} business_date, status, count(DISTINCT order_id) AS orders_count,
            count(DISTINCT customer_id) AS customers_count, {total()} AS total_amount
        FROM {relation} WHERE business_date IS NOT NULL AND status IS NOT NULL
        GROUP BY ALL HAVING count(amount) > 0)"""


BOOKED_IN_WINDOW = in_date_range("business_date", WINDOW)
INGESTED_IN_WINDOW = in_date_range("ingested_at::DATE", WINDOW)

# Base CTEs shared by most queries.
WITH_FEED = f"""WITH RECURSIVE
    feed AS {cast_feed("orders_raw")},
    deduplicated AS {events("feed")},
    timeline AS (SELECT * FROM deduplicated WHERE order_id IS NOT NULL AND ingested_at IS NOT NULL),
    detail AS {select_latest_orders("feed")},
    window_rows AS (SELECT * FROM feed
        WHERE {BOOKED_IN_WINDOW} OR {INGESTED_IN_WINDOW}),
    touched_dates AS (SELECT business_date FROM window_rows UNION
        SELECT business_date FROM feed WHERE event_id IN (SELECT event_id FROM window_rows)),
    calendar AS (SELECT DATE '{PERIOD.first}' + range::INTEGER AS day FROM range({len(PERIOD)}))"""

# Non-null business dates that a repair overwrites. A row with a null event_id supersedes the
# latest earlier row with a null event_id.
REPAIRED_DATES = f"""(FROM (FROM touched_dates
    UNION FROM calendar WHERE {in_date_range("day", WINDOW)} AND EXISTS (FROM window_rows)
    UNION SELECT business_date FROM {before(WINDOW.first)}
        WHERE event_id IS NULL AND EXISTS (FROM window_rows WHERE event_id IS NULL)
        QUALIFY rank() OVER (ORDER BY ingested_at DESC) = 1
    ) WHERE business_date IS NOT NULL)"""

FEED_AND_DELIVERY = (
    f"(SELECT * FROM feed UNION ALL SELECT * FROM {cast_feed('orders_incoming')})"
)

# Feed rows joined to every calendar `run_date` whose lookback window includes them.
RUN_EXTRACTS = """(SELECT day AS run_date, feed.* FROM calendar JOIN feed
    ON business_date BETWEEN day - 2 AND day OR ingested_at::DATE BETWEEN day - 2 AND day)"""

# Deduplicated messages. `body` is the payload if it is a JSON object with unique keys, else NULL.
WITH_MESSAGES = """WITH
    valid AS (SELECT DISTINCT message_id, enqueued_at,
        CASE WHEN json_valid(payload) THEN payload END AS payload FROM order_messages),
    messages AS (SELECT message_id, enqueued_at,
        CASE WHEN json_type(payload) = 'OBJECT'
            AND len(json_keys(payload)) = list_unique(json_keys(payload)) THEN payload END AS body
        FROM valid)"""
