"""Maintain the daily HLL audience sketches used to estimate reach without rescanning usage."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellmeter.reports.estimates import audience_sketches
from cellmeter.session import cached
from cellmeter.stores.base import Store, collect_distinct_hours
from cellmeter.stores.tables import APP_AUDIENCES


def update_audiences(usage: DataFrame, store: Store) -> None:
    """Merge usage into ``app_audiences``, which holds one sketch per app and day. The merge is idempotent."""
    store.prepare(APP_AUDIENCES)
    with cached(audience_sketches(usage)) as sketches:
        days = collect_distinct_hours(sketches)
        merged = (
            sketches.unionByName(store.read(APP_AUDIENCES, days))
            .groupBy(*APP_AUDIENCES.key)
            .agg(F.hll_union_agg("devices").alias("devices"))
        )
        store.replace(APP_AUDIENCES, merged, days)
