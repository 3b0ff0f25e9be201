"""Tests that temporary Spark config defaults last until all contexts exit and never override explicit settings."""

from contextlib import ExitStack

from creditlake.session import session_defaults

SETTING = "spark.creditlake.example"


def test_default_persists_until_last_overlapping_context_exits(spark):
    with ExitStack() as first_context:
        first_context.enter_context(session_defaults(spark, {SETTING: "on"}))
        with session_defaults(spark, {SETTING: "on"}):
            first_context.close()
            assert spark.conf.get(SETTING, None) == "on"
    assert spark.conf.get(SETTING, None) is None


def test_default_does_not_override_explicit_session_config(spark):
    session = spark.newSession()
    session.conf.set(SETTING, "chosen")
    with session_defaults(session, {SETTING: "on"}):
        assert session.conf.get(SETTING) == "chosen"
    assert session.conf.get(SETTING) == "chosen"
