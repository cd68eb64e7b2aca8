"""Change events listing the records affected by each delivery, so subscribers don't have to poll the tables."""

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, lit, size

from forecourt.functions import lists
from forecourt.functions.text import is_non_empty
from forecourt.operators.dedupe import first_per_key
from forecourt.operators.joins import flag_matches, semi_join, anti_join, lookup_join
from forecourt.operators.merge import MergePolicy, merge
from forecourt.operators.ordered import with_row_numbers
from forecourt.plans.dms.deals import sold_vehicle
from forecourt.sources.links import get_active_links
from forecourt.sources.tables import read_links
from forecourt.storage.layouts import FolderOutput, Table
from forecourt.storage.run import Run
from forecourt.streaming.runner import IngestConfig, StreamJob


@dataclass(frozen=True)
class ChangeFeed:
    """A table's change feed, with one event per `delivery` and dealer link.

    Each event lists the affected `key` values in `keys` and counts those not seen in any earlier delivery
    in `new_keys`. `name` is the prefix for the feed's tables and output directory. If `keys_per_part` is set,
    events are split into parts of at most that many keys, with a zero-based `part_no`.
    """

    name: str
    table_name: str
    delivery: str
    key: str
    keys: str
    new_keys: str
    keys_per_part: int | None = None

    def __post_init__(self) -> None:
        if self.keys_per_part is not None and self.keys_per_part < 1:
            raise ValueError("a part holds at least one key")

    @property
    def _part(self) -> list[str]:
        return ["part_no"] if self.keys_per_part else []

    @property
    def events(self) -> Table:
        columns = f"""
            {self.delivery} bigint, link_id bigint, partner string, dealer_code string, table_name string,
            {self.keys} array<string>, {self.new_keys} bigint"""
        columns += "".join(f", {name} int" for name in self._part)
        return Table(
            f"{self.name}_change_events",
            columns,
            key=(self.delivery, "link_id", *self._part),
        )

    @property
    def announced(self) -> Table:
        """The table mapping each published key to the first delivery that contained it."""
        columns = f"dealer_code string, {self.key} string, {self.delivery} bigint"
        return Table(
            f"{self.name}_announced_keys", columns, key=("dealer_code", self.key)
        )

    def in_parts(
        self, changed_keys: DataFrame, existing_events: DataFrame | None
    ) -> DataFrame:
        """Assign each key a `part_no`. Late-arriving keys are numbered after the delivery's `existing_events`."""
        if not self.keys_per_part:
            return changed_keys
        delivery_key = [self.delivery, "dealer_code"]
        numbered = with_row_numbers(changed_keys, delivery_key, [self.key])
        if existing_events is not None:
            per_link = semi_join(existing_events, changed_keys, delivery_key).groupBy(
                *delivery_key, "link_id"
            )
            key_counts = per_link.agg(F.sum(size(self.keys)).alias("earlier"))
            offsets = key_counts.groupBy(*delivery_key).agg(
                F.max("earlier").alias("earlier")
            )
            numbered = lookup_join(numbered, offsets, delivery_key).withColumn(
                "row_no", expr("row_no + nvl(earlier, 0)")
            )
        return numbered.select(
            *changed_keys.columns,
            expr(f"int((row_no - 1) DIV {self.keys_per_part:d}) AS part_no"),
        )

    def announce(
        self, run: Run, df: DataFrame, key_expr: Column, links: DataFrame
    ) -> None:
        """Publish each of a batch's change events once.

        If more rows arrive for an already published delivery, its event is updated in the table and written
        to the `<name>_amendments` directory instead of being republished.
        """
        change_columns = [self.delivery, "dealer_code", self.key]
        keyed = df.withColumn(self.key, key_expr).where(is_non_empty(self.key))
        changed_keys = run.stage(
            run.unseen(
                keyed.groupBy(*change_columns).agg(
                    F.min("landed_at").alias("landed_at")
                ),
                *change_columns,
            )
        )
        first_occurrences = first_per_key(
            changed_keys, self.announced.key, ["landed_at", self.delivery]
        )
        inserted_keys = run.insert_missing(self.announced, first_occurrences).result()
        existing_events = run.stored(self.events)
        per_delivery = (
            flag_matches(
                self.in_parts(changed_keys, existing_events),
                inserted_keys,
                change_columns,
                "is_new",
            )
            .groupBy(self.delivery, "dealer_code", *self._part)
            .agg(
                lists.collect_sorted_set(self.key).alias(self.keys),
                count_if("is_new").alias(self.new_keys),
            )
        )
        active_links = get_active_links(links, "dms").select(
            "dealer_code", "link_id", "partner"
        )
        batch_events = lookup_join(
            per_delivery, active_links, ["dealer_code"], "inner"
        ).withColumn("table_name", lit(self.table_name))
        policy = MergePolicy(
            first=["partner", "dealer_code", "table_name"],
            united=[self.keys],
            total=[self.new_keys],
        )
        events = run.upsert(
            self.events, merge(existing_events, batch_events, self.events.key, policy)
        ).result()
        if existing_events is not None:
            run.publish(
                FolderOutput(f"{self.name}_amendments", format="json"),
                semi_join(events, existing_events, self.events.key),
            )
            events = anti_join(events, existing_events, self.events.key)
        run.publish(FolderOutput(f"{self.name}_changes", format="json"), events)


ORDER_CHANGES = ChangeFeed(
    "load", "service_repair_order", "file_id", "ro_no", "ro_nos", "new_orders"
)
SALE_CHANGES = ChangeFeed(
    "sale", "vehicle_sale", "file_id", "vin", "vins", "new_vins", keys_per_part=10_000
)
APPOINTMENT_CHANGES = ChangeFeed(
    "appointment",
    "appointment",
    "message_id",
    "appointment_no",
    "appointment_nos",
    "new_appointments",
)


def load_change_event_stream(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    ingest_config: IngestConfig = IngestConfig(),
) -> DataFrame:
    """Publish one event per file and dealer link, listing the affected repair orders and counting the new ones.

    Writes one JSON document per event to `load_changes`. Maintains and returns `load_change_events`.
    """
    links = read_links(spark, source, target)
    job = StreamJob(
        "load_change_event_stream",
        "ro_lines",
        lambda run, lines: ORDER_CHANGES.announce(run, lines, col("ro_no"), links),
        columns=["file_id", "landed_at", "dealer_code", "ro_no"],
        whole="file_id",
    )
    return job.run(spark, source, target, ingest_config).read(ORDER_CHANGES.events)


def sale_change_event_stream(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    ingest_config: IngestConfig = IngestConfig(),
    vins_per_part: int = SALE_CHANGES.keys_per_part,
) -> DataFrame:
    """Publish one event per file and dealer link, listing the sold vehicles and counting the new ones.

    Events are split into zero-indexed parts of at most `vins_per_part` vehicles to bound the document size.
    Writes one JSON document per part to `sale_changes`. Maintains and returns `sale_change_events`.
    """
    feed = replace(SALE_CHANGES, keys_per_part=vins_per_part)
    links = read_links(spark, source, target)
    job = StreamJob(
        "sale_change_event_stream",
        "deal_records",
        lambda run, deals: feed.announce(run, deals, sold_vehicle()["vin"], links),
        columns=["file_id", "landed_at", "dealer_code", "vehicles"],
        whole="file_id",
    )
    return job.run(spark, source, target, ingest_config).read(feed.events)


def appointment_change_event_stream(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    ingest_config: IngestConfig = IngestConfig(),
) -> DataFrame:
    """Publish one event per message and dealer link, identifying the appointment and whether it is new.

    Writes one JSON document per event to `appointment_changes`. Maintains and returns `appointment_change_events`.
    """
    links = read_links(spark, source, target)
    job = StreamJob(
        "appointment_change_event_stream",
        "appointment_messages",
        lambda run, messages: APPOINTMENT_CHANGES.announce(
            run, messages, col("appointment_no"), links
        ),
        columns=["message_id", "landed_at", "dealer_code", "appointment_no"],
    )
    return job.run(spark, source, target, ingest_config).read(
        APPOINTMENT_CHANGES.events
    )
