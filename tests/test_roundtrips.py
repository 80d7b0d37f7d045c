"""Publishing jobs have no expected-result SQL; their messages must decode back
to exactly the rows they were made from."""

import math

from pyspark.sql import functions as F

from cardlake.functions.codec import decode_payload
from cardlake.plans import streams
from cardlake.schemas import TRANSACTION_COLUMNS
from cardlake.sources.tables import read_table


def _decoded(values):
    return values.select(decode_payload("value").alias("r")).select("r.*")


def _rows(df):
    def norm(v):
        return "nan" if isinstance(v, float) and math.isnan(v) else v

    return sorted((tuple(norm(x) for x in r) for r in df.collect()), key=repr)


def test_alerts_to_topic_decodes_to_the_alerts(spark, tables):
    published = streams.alerts_to_topic(spark, tables)
    alerts = streams.high_risk_alert_stream(spark, tables)
    assert published.columns == ["value"]
    assert _rows(_decoded(published)) == _rows(alerts)


def test_published_transactions_decode_to_the_raw_rows(spark, tables):
    published = streams.publish_transactions_json(spark, tables)
    raw = read_table(spark, tables, "card_txns").select(*TRANSACTION_COLUMNS)
    finite = F.when(F.abs("amount") < float("inf"), F.col("amount"))
    back = _decoded(published).withColumn("amount", finite)
    assert _rows(back) == _rows(raw.withColumn("amount", finite))
