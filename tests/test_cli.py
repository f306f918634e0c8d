"""CLI tests. Each command starts with an empty catalog, as it would in a separate process."""

import shutil
import uuid

import pytest
from terrace.plans.queries import build_scratch_lake
from terrace.settings import Settings, SettingsError
from tests.support import simulate_restart


def collect_stored_rows(lake, layer: str, table: str) -> list:
    return sorted(simulate_restart(lake).require(layer, table).collect())


def test_settings_precedence_is_options_then_env_then_file(tmp_path, monkeypatch):
    config_file = tmp_path / "terrace.toml"
    config_file.write_text('lake = "a"\nextracts = "a"\ndatabase_schema = "a"\n')
    monkeypatch.setenv("TERRACE_LAKE", "b")
    monkeypatch.setenv("TERRACE_EXTRACTS", "b")
    assert Settings.load(str(config_file), lake="c") == Settings(
        "c", extracts="b", database_schema="a"
    )
    config_file.write_text('lago = "a"\n')
    with pytest.raises(SettingsError, match="lago"):
        Settings.load(str(config_file))
