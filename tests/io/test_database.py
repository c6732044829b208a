from dataclasses import replace

import pytest
from opsflow.sources.database import (
    SETTING_PREFIX,
    Database,
    embedded_database,
)
from tests.support import table


@pytest.fixture
def database(spark):
    with embedded_database(spark) as db:
        yield db


def test_connection_loads_from_spark_conf_and_hides_password_in_repr(spark):
    # The URL and password are dummy values.
    options = {"url": "jdbc:postgresql://db.example/reports", "password": "made-up"}
    assert Database.from_settings(spark) is None
    try:
        for name, value in options.items():
            spark.conf.set(SETTING_PREFIX + name, value)
        db = Database.from_settings(spark)
    finally:
        for name in options:
            spark.conf.unset(SETTING_PREFIX + name)
    assert db == Database(options["url"], {"password": "made-up"})
    assert "made-up" not in repr(db)
