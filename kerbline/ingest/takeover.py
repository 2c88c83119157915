"""Take over a landing store written by another tool, using only its data files and success markers."""

from pyspark.sql import DataFrame

from kerbline.ingest.inventory import get_marked_prefixes, classify_takeover_states
from kerbline.ingest.landing import LandingStore
from kerbline.ingest.raw_load import load_raw_tables, loaded_partitions
from kerbline.ingest.runs import ingest
from kerbline.ingest.settings import DEFAULT_SETTINGS, IngestSettings
from kerbline.sources.scratch import materialize
from kerbline.sources.tables import TableFolder


def take_over_store(
    store: LandingStore,
    responses: DataFrame,
    raw_tables: TableFolder,
    settings: IngestSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Ingest `responses`, load each completed partition once, and return a status report per partition.

    `state` is `adopted` if the partition already had a success marker, `rewritten` if it was written over stale files,
    `written` if it is new, and `unfinished` otherwise. The other columns describe what was loaded into the raw tables.
    """
    objects_before = materialize(store.objects(), "inherited")
    ingest(responses, store, settings)
    load_raw_tables(store, raw_tables)
    objects_after = materialize(store.objects(), "objects")
    completed = store.manifest(get_marked_prefixes(objects_after)).select(
        "prefix", "completed_at"
    )
    return (
        classify_takeover_states(objects_before, objects_after)
        .join(completed, "prefix", "left")
        .join(loaded_partitions(raw_tables), "prefix", "left")
        .fillna({"loaded_rows": 0})
    )
