"""Tests that a load partitions links by work and minimizes shuffles."""

import re

from bibliomart.sources.tables import open_tables
from bibliomart.staging.changes import find_new_concept_links
from bibliomart.staging.records import read_accepted_records
from tests.building import record
from tests.comparing import collect_sorted_rows


def test_finding_new_links_shuffles_once_by_work_id(spark, tables, configure, plans_of):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    raw_records = [
        record(i, i, "W1", concepts=[{"id": "C1"}, {"id": "C2"}]) for i in range(2)
    ]
    stored_tables = open_tables(
        spark,
        tables(
            raw_works=raw_records, bridge_work_concepts=[("W1", "C1"), ("W2", "C2")]
        ),
    )
    links_df = find_new_concept_links(
        read_accepted_records(spark, stored_tables), stored_tables
    )
    assert (
        len(re.findall(r"Exchange hashpartitioning\(work_id#", plans_of(links_df))) == 1
    )
    assert collect_sorted_rows(links_df) == [("W1", "C2")]
