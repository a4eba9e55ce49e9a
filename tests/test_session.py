"""Tests that user settings override library defaults and that writes leave the session config unchanged."""

from stumpline import TableFolder, build_session
from stumpline.queries.inputs import stored_tables
from stumpline.scale.sizing import is_small
from stumpline.session import SAFETY_DEFAULTS, with_settings


def test_user_settings_override_defaults(spark):
    with with_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1m"}):
        assert build_session().conf.get("spark.sql.autoBroadcastJoinThreshold") == "1m"


def test_publish_leaves_session_config_unchanged(spark, tmp_path):
    session = spark.newSession()
    original_conf = session.conf.getAll
    TableFolder(session, tmp_path).publish({"numbers": session.range(3)})
    assert session.conf.getAll == original_conf


def test_millions_of_rows_in_a_small_file_are_not_broadcast(spark, tmp_path, capsys):
    spark.range(12_000_000).selectExpr("id div 12 AS inning_id").write.parquet(
        str(tmp_path / "overs")
    )
    assert (
        sum(file.stat().st_size for file in tmp_path.glob("overs/*.parquet")) < 10 << 20
    )
    overs = spark.read.parquet(str(tmp_path / "overs"))
    spark.range(10**10).toDF("inning_id").join(overs, "inning_id").explain()
    assert "Broadcast" not in capsys.readouterr().out and not is_small(overs)


def test_stored_tables_applies_safety_defaults_only_to_unset_keys(spark, sample):
    session, (overridden_key, unset_key) = spark.newSession(), SAFETY_DEFAULTS
    session.conf.set(overridden_key, "3")
    stored_tables(session, sample)
    assert (session.conf.get(overridden_key), session.conf.get(unset_key)) == (
        "3",
        SAFETY_DEFAULTS[unset_key],
    )
