"""Jobs that write tables: a second run changes nothing, and runs get their own ids."""

import random

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from panelcast import jobs
from panelcast.plans import runs
from panelcast.plans.panel import PanelInputs, prepare_panel, write_prepared_panel
from panelcast.sources.tables import RUN_LOG_SCHEMA
from tests.conftest import data_dir


@pytest.mark.parametrize("job", [jobs.ingest_daily_bars, jobs.run_log_current, jobs.stream_current_bars, jobs.stream_late_rows])
def test_second_run_gives_the_same_rows(spark, tmp_path, job):
    first = sorted(job(spark, data_dir("sf0.001"), str(tmp_path / "out")).collect(), key=repr)
    again = sorted(job(spark, data_dir("sf0.001"), str(tmp_path / "out")).collect(), key=repr)
    assert first and repr(first) == repr(again)


def test_each_model_run_is_logged_under_its_own_id(spark, tmp_path, monkeypatch):
    def made_up(name):
        row = {f.name: None for f in RUN_LOG_SCHEMA.fields} | {"model_name": name}
        return lambda inputs, run_id: spark.createDataFrame([tuple((row | {"run_id": run_id}).values())], RUN_LOG_SCHEMA)

    monkeypatch.setattr(runs, "run_logistic", made_up("LogisticRegression"))
    monkeypatch.setattr(runs, "run_svm", made_up("SVC"))
    log = str(tmp_path / "log")
    jobs.run_logistic(spark, data_dir("sf0.001"), log)
    jobs.run_svm(spark, data_dir("sf0.001"), log)
    assert sorted((r.run_id, r.model_name) for r in spark.read.parquet(log).collect()) == [(1, "LogisticRegression"), (2, "SVC")]


def test_a_month_of_bars_has_few_files(spark, tmp_path):
    jobs.ingest_daily_bars(spark, data_dir("sf0.01"), str(tmp_path / "bars"))
    files = [len(list(month.glob("*.parquet"))) for month in (tmp_path / "bars").glob("month=*")]
    assert len(files) > 12 and max(files) <= 2


def test_leaving_stocks_are_worked_out_once(spark, tmp_path):
    """A choice that differs each time it is made: the list and the panel have to agree."""
    inputs = PanelInputs(spark, data_dir("sf0.01"), reuse=True)
    chosen = F.udf(lambda _: random.SystemRandom().random() < 0.5, "boolean").asNondeterministic()
    stocks = inputs.stocks.select("ticker").distinct()
    write_prepared_panel(inputs, str(tmp_path), leaving=stocks.withColumn("leaves", chosen("ticker")).where("leaves").drop("leaves"))
    left = {r.ticker for r in spark.read.parquet(str(tmp_path / "dropped_stocks")).collect()}
    stayed = {r.ticker for r in spark.read.parquet(str(tmp_path / "panel")).where("asset_type = 'Stocks'").select("ticker").distinct().collect()}
    assert left and stayed == {r.ticker for r in stocks.collect()} - left


def test_rows_of_stocks_are_written_without_a_sort_by_asset_type(spark, tmp_path, monkeypatch):
    """Spark sorts what a writer with partition columns gets."""
    by_column, sorted_first = DataFrameWriter.partitionBy, []
    monkeypatch.setattr(DataFrameWriter, "partitionBy", lambda self, *columns: sorted_first.append(self._df) or by_column(self, *columns))
    inputs = PanelInputs(spark, data_dir("sf0.001"), reuse=True)
    write_prepared_panel(inputs, str(tmp_path))
    assert not any(df.where("asset_type = 'Stocks'").count() for df in sorted_first)
    panel = prepare_panel(inputs)
    stored = spark.read.parquet(str(tmp_path / "panel")).select(panel.columns)
    assert {r.asset_type for r in stored.select("asset_type").distinct().collect()} == {"Stocks", "Index", "Calendar"}
    assert sorted(map(repr, stored.collect())) == sorted(map(repr, panel.collect()))


def test_a_stored_panel_is_not_overwritten_and_may_lack_stocks(spark, tmp_path):
    bars = spark.read.parquet(f"{data_dir('sf0.001')}/daily_bars.parquet").where("asset_type = 'Index'")
    bars.write.parquet(str(tmp_path / "tables/daily_bars.parquet"))
    inputs = PanelInputs(spark, str(tmp_path / "tables"))
    write_prepared_panel(inputs, str(tmp_path / "out"))
    assert spark.read.schema(prepare_panel(inputs).schema).parquet(str(tmp_path / "out/panel")).count() == 0
    with pytest.raises(AnalysisException):
        write_prepared_panel(inputs, str(tmp_path / "out"))
