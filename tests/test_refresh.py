"""A refresh stopped at any point and restarted gives the tables of an uninterrupted one."""

from __future__ import annotations

import tempfile

import pytest

from clinicore.plans import clean, pipeline
from clinicore.plans.concurrent import run_all
from clinicore.plans.jobs import AS_OF
from clinicore.plans.pipeline import run_full_refresh
from clinicore.plans.reports import REPORT_NAMES
from clinicore.plans.specs import TABLE_NAMES
from clinicore.sources.warehouse import Warehouse
from tests.conftest import assert_same_rows, counting_reads
from tests.golden import write_golden


class Killed(BaseException):
    """Stands in for a lost process; not an error that the refresh could handle."""


class DyingWarehouse(Warehouse):
    """Dies halfway through writing the table ``dies_at``."""

    dies_at = ""

    def write_measured(self, name, df, token=None, metrics=None):
        if name == self.dies_at:
            df.limit(1).write.parquet(self.snapshot_dir(name, f"{token}.partial"))
            raise Killed(name)
        return super().write_measured(name, df, token, metrics)


def test_interrupted_refresh_ends_like_an_uninterrupted_one(spark):
    folder = lambda: tempfile.mkdtemp(prefix="refresh-", dir="/tmp")
    source, whole, root = write_golden(spark, folder()), Warehouse(spark, folder()), folder()
    run_full_refresh(spark, source, whole, "run", as_of=AS_OF)

    def stop_between_tables(step):
        if step == "load:appointments":
            raise Killed(step)

    for table in ("treatments", "_analysis_view", "age_by_gender"):
        dying = DyingWarehouse(spark, root)
        dying.dies_at = table
        with pytest.raises(Killed):
            run_full_refresh(spark, source, dying, "run", as_of=AS_OF)
        assert not dying.exists(table)
        with pytest.raises(Killed):
            run_full_refresh(spark, source, Warehouse(spark, root), "run", as_of=AS_OF, after_step=stop_between_tables)
    restarted = Warehouse(spark, root)
    for _ in range(2):
        run_full_refresh(spark, source, restarted, "run", as_of=AS_OF)
        for name in (*TABLE_NAMES, *REPORT_NAMES):
            assert_same_rows(restarted.read(name), whole.read(name).collect())


def test_a_restart_reads_no_extract_that_it_has_stored(spark, monkeypatch):
    folder = lambda: tempfile.mkdtemp(prefix="refresh-", dir="/tmp")
    source, warehouse = write_golden(spark, folder()), Warehouse(spark, folder())
    first = run_full_refresh(spark, source, warehouse, "run", as_of=AS_OF).collect()
    counters = []

    def read_raw_tables(*args):
        pairs = {name: counting_reads(raw) for name, raw in clean.read_raw_tables(*args).items()}
        counters.extend(read for _, read in pairs.values())
        return {name: raw for name, (raw, _) in pairs.items()}

    monkeypatch.setattr(pipeline, "read_raw_tables", read_raw_tables)
    assert run_full_refresh(spark, source, warehouse, "run", as_of=AS_OF).collect() == first
    assert len(counters) == 5 and not any(read.value for read in counters)


def test_no_task_starts_after_a_failure():
    started = []

    def fail():
        raise Killed("first")

    with pytest.raises(Killed):
        run_all({"a": fail, **{str(i): (lambda i=i: started.append(i)) for i in range(50)}}, max_workers=1)
    assert len(started) < 50
