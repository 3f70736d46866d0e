"""Reports on resent, corrected and rebooked events."""

from pyspark.sql import DataFrame, SparkSession

from daybook.queries import dataset, sql
from daybook.reports import corrections


def redated_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find corrections that changed an event's business date."""
    return corrections.find_redated_events(dataset.feed(spark, data_dir))


REDATED_EVENTS_SQL = f"""{sql.WITH_FEED}
    SELECT DISTINCT event_id, f.business_date AS former_date, w.business_date AS final_date,
        w.order_id, w.ingested_at AS corrected_at, (final_date - former_date)::INTEGER AS days_moved
    FROM feed f JOIN deduplicated w USING (event_id)
    WHERE former_date IS NOT NULL AND former_date IS DISTINCT FROM final_date"""


def resend_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find events with conflicting versions, flagging those that ingestion time cannot resolve."""
    return corrections.find_resend_conflicts(dataset.feed(spark, data_dir))


RESEND_CONFLICTS_SQL = f"""{sql.WITH_FEED},
    versions AS (SELECT *, (order_id, customer_id, status, amount, business_date) AS content,
        rank() OVER (PARTITION BY event_id ORDER BY ingested_at DESC NULLS LAST) = 1 AS newest
        FROM feed WHERE event_id IS NOT NULL)
    SELECT event_id, count(*) AS deliveries, count(DISTINCT content) AS variants,
        concat_ws(',', if(count(DISTINCT [order_id]) > 1, 'order_id', NULL),
            if(count(DISTINCT [customer_id]) > 1, 'customer_id', NULL),
            if(count(DISTINCT [status]) > 1, 'status', NULL),
            if(count(DISTINCT [amount]) > 1, 'amount', NULL),
            if(count(DISTINCT [business_date]) > 1, 'business_date', NULL)) AS changed_columns,
        count(DISTINCT content) FILTER (newest) > 1 AS undecided
    FROM versions GROUP BY event_id HAVING variants > 1"""


def superseded_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row dropped by deduplication, with the reason and the row that superseded it."""
    return corrections.find_superseded_rows(dataset.feed(spark, data_dir))


SUPERSEDED_ROWS_SQL = f"""{sql.WITH_FEED}
    SELECT l.*, 'resend' AS reason, w.event_id AS winner_event_id,
        w.ingested_at AS winner_ingested_at
    FROM (FROM feed EXCEPT ALL FROM deduplicated) l
    JOIN deduplicated w ON l.event_id IS NOT DISTINCT FROM w.event_id
    UNION ALL
    SELECT l.*, 'superseded', w.event_id, w.ingested_at
    FROM (FROM deduplicated EXCEPT ALL FROM detail) l
    JOIN detail w ON l.order_id IS NOT DISTINCT FROM w.order_id
        AND l.business_date IS NOT DISTINCT FROM w.business_date"""


def out_of_order_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose status comes from an older event that arrived out of order."""
    return corrections.find_out_of_order_states(dataset.feed(spark, data_dir))


OUT_OF_ORDER_STATES_SQL = f"""{sql.WITH_FEED},
    highest AS (FROM deduplicated QUALIFY row_number() OVER (
        PARTITION BY order_id, business_date ORDER BY event_id DESC NULLS LAST) = 1)
    SELECT order_id, business_date, k.event_id AS kept_event_id, k.status AS kept_status,
        h.event_id AS highest_event_id, h.status AS highest_status
    FROM detail k JOIN highest h USING (order_id, business_date)
    WHERE k.event_id IS NOT NULL AND k.status IS DISTINCT FROM h.status"""


def linked_order_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of orders linked by rebooked events."""
    return corrections.find_linked_order_groups(dataset.feed(spark, data_dir))


LINKED_ORDER_GROUPS_SQL = """WITH RECURSIVE
    uses AS (SELECT DISTINCT event_id, order_id FROM orders_raw),
    links AS (SELECT DISTINCT a.order_id AS here, b.order_id AS there
        FROM uses a JOIN uses b USING (event_id) WHERE here != there),
    reach(start, here) AS (SELECT here, here FROM links
        UNION SELECT start, there FROM reach JOIN links USING (here))
    SELECT start AS order_id, min(here) AS group_id, count(DISTINCT here) AS group_size
    FROM reach GROUP BY start"""


def order_id_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each rebooked order ID to its final order ID."""
    return corrections.resolve_order_ids(dataset.feed(spark, data_dir))


ORDER_ID_RESOLUTION_SQL = f"""{sql.WITH_FEED},
    redirects AS (SELECT f.order_id, w.order_id AS target
        FROM feed f JOIN deduplicated w USING (event_id) WHERE f.order_id != w.order_id
        QUALIFY row_number() OVER (PARTITION BY f.order_id
            ORDER BY w.ingested_at DESC NULLS LAST, event_id DESC) = 1),
    resolved(order_id, final_order_id, hops) AS (
        SELECT order_id, target, 1 FROM redirects
        WHERE target NOT IN (SELECT order_id FROM redirects)
        UNION ALL SELECT r.order_id, final_order_id, hops + 1
        FROM redirects r JOIN resolved ON r.target = resolved.order_id)
    SELECT order_id, final_order_id, hops, hops IS NULL AS circular
    FROM redirects LEFT JOIN resolved USING (order_id)"""
