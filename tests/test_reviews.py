"""Both reviews end to end on the edge-case shop, also after a run that stops half way."""

from __future__ import annotations

import pytest

from storelens.plans import reviews
from storelens.sources.sinks import read_published
from tests.edge_fixture import write_edge_fixture


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory) -> str:
    return write_edge_fixture(spark, str(tmp_path_factory.mktemp("review-shop")))


def counted(spark, root, manifest) -> dict[str, int]:
    """The manifest as a dict, after checking that each report holds the rows it names."""
    rows = [tuple(r) for r in manifest.collect()]
    assert len(rows) == len(dict(rows))
    assert all(read_published(spark, root, name).count() == n for name, n in rows)
    return dict(rows)


def test_first_review_survives_a_stop(spark, shop, tmp_path, monkeypatch):
    root, publish, written = str(tmp_path / "first"), reviews.publish, []

    def stops(df, root, name, **options):
        if len(written) == 6:
            raise RuntimeError("stopped for the test")
        written.append(name)
        return publish(df, root, name, **options)

    with monkeypatch.context() as patch:
        patch.setattr(reviews, "publish", stops)
        with pytest.raises(RuntimeError, match="stopped for the test"):
            reviews.run_eight_month_review(spark, shop, root)
    found = counted(spark, root, reviews.run_eight_month_review(spark, shop, root))
    assert len(found) == 16
    assert found["landing_page_conversion"] == 2 and found["page_first_seen"] == 1


def test_second_review_writes_six_reports(spark, shop, tmp_path):
    root = str(tmp_path / "second")
    assert len(counted(spark, root, reviews.run_three_year_review(spark, shop, root))) == 6
