"""Table creation and schema conformance."""

from dugout.sources.tables import conform_schema, create_tables, shared_root, table_schemas


def test_create_tables_is_repeatable(spark, tmp_path):
    root = f"{shared_root(spark)}/create-{tmp_path.name}"
    create_tables(spark, root)
    create_tables(spark, root)
    for name, schema in table_schemas().items():
        df = spark.read.parquet(f"{root}/{name}")
        assert df.count() == 0
        assert [f.name for f in df.schema.fields] == [f.name for f in schema.fields]


def test_conform_fills_defaults_and_keeps_nulls(spark):
    df = spark.createDataFrame([(1, None)], "lineup_id bigint, batting_order int")
    row = conform_schema(df, "lineups").first()
    assert row.is_starter is True and row.batting_order is None and row.game_id is None
    pas = conform_schema(spark.createDataFrame([(5, 2)], "game_id bigint, at_bat_number bigint"), "at_bats").first()
    assert (pas.runs_scored, pas.is_hit, pas.runner_on_1b) == (0, False, False)
