"""Result-feed and loading queries against reference SQL."""

from __future__ import annotations

import os

import pytest

from dayclock.plans import store


def test_loading_the_same_feed_again_changes_nothing(spark, sf001, tmp_path):
    out = str(tmp_path / "load")
    first = sorted(map(tuple, store.upsert_metrics(spark, sf001, out_dir=out).collect()))
    # A second run over the same folder resumes from the saved position and
    # re-seeds from the same store: nothing may change.
    again = sorted(map(tuple, store.upsert_metrics(spark, sf001, out_dir=out).collect()))
    assert first == again
