import pytest

from tests.conftest import assert_same
from uptake.operators import messages as M
from uptake.plans import ingest as I
from uptake.plans import log as L

CASES = [
    (L.route_messages, M.ROUTE_MESSAGES_SQL),
    (L.parse_topics, M.PARSE_TOPICS_SQL),
    (L.decode_payloads, M.DECODE_PAYLOADS_SQL),
    (I.ingest_batch_job, M.INGEST_ROWS_SQL),
    (L.unrouted_topics, M.UNROUTED_TOPICS_SQL),
    (L.redelivery_report, M.REDELIVERY_REPORT_SQL),
    (L.late_message_report, M.LATE_MESSAGE_REPORT_SQL),
    (L.untagged_point_collisions, M.UNTAGGED_POINT_COLLISIONS_SQL),
    (L.payload_field_catalog, M.PAYLOAD_FIELD_CATALOG_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, duck, tables_dir, job, sql):
    assert_same(job(spark, tables_dir), duck, sql)
