"""Session settings: how much of a table goes to Python at once."""

import pyarrow as pa

from eventlens.session import BATCH_SETTING, prepare


def _largest_batch(session) -> int:
    """Bytes in the largest batch that Python gets of 16 MB of made-up texts."""

    def sizes(batches):
        for batch in batches:
            yield pa.record_batch([pa.array([batch.nbytes])], ["n"])

    texts = session.range(0, 4_000, 1, 1).selectExpr("repeat('x', 4000) as text")
    return max(r.n for r in texts.mapInArrow(sizes, "n long").collect())


def test_batches_of_long_texts_stay_small(spark):
    assert _largest_batch(prepare(spark.newSession())) < 3 << 20


def test_own_batch_limit_stays(spark):
    session = spark.newSession()
    session.conf.set(BATCH_SETTING, "8m")
    assert 6 << 20 < _largest_batch(prepare(session)) < 10 << 20
