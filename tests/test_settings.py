"""Tests for config parsing and the settings table, using valid and invalid synthetic configs."""

import pytest

from soilbreath.config import EXAMPLE_CONFIG, SETTING_COLUMNS, ConfigError, parse_config
from soilbreath.jobs.settings import SettingsStore
from soilbreath.queries import settings
from tests.comparing import assert_same_rows
from tests.made_up import timestamp_at, config_text, run, table


def test_parses_example_config():
    values = [22, 6, 10, 2, 0.1, 0.05, "multiplexed", 1]
    assert parse_config(EXAMPLE_CONFIG) == dict(zip(SETTING_COLUMNS, values))


def test_parses_toml_syntax_variants():
    text = (
        "title = 'ignored'\r\nblank = { index = 0x1, mode = \"other\" }\r\n"
        "flux-calculation.flow_rate = 2\r\n'flux-calculation'.soil_surface_area = -1e-2\r\n"
        "[samples]\r\n# total_cycles = 5\r\ntotal_cycles = 1_000\r\nsamples_per_cycle = +2\r\n"
        "minutes_per_sample = 0\r\ndiscard_minutes = 1"
    )
    assert list(parse_config(text).values()) == [1000, 2, 0, 1, 2.0, -0.01, "other", 1]


@pytest.mark.parametrize(
    "text, reason",
    [
        (None, "syntax"),
        ("[samples", "syntax"),
        (config_text() + "\nindex = 2", "syntax"),
        ("", "keys"),
        ("samples = 1", "keys"),
        (config_text() + "\nextra = 1", "keys"),
        (config_text(total_cycles="'x'").replace("index", "Index"), "keys"),
        (config_text(total_cycles=2.0), "type"),
        (config_text(total_cycles="true"), "type"),
        (config_text(total_cycles=2**63), "type"),
        (config_text(flow_rate="'0.1'"), "type"),
        (config_text().replace("'multiplexed'", "1"), "type"),
    ],
)
def test_invalid_config_reports_first_error(text, reason):
    with pytest.raises(ConfigError) as exc_info:
        parse_config(text)
    assert exc_info.value.reason == reason


def test_load_config_files_matches_per_file_parsing(medium):
    expected = {}
    for file in medium["config_files"].collect():
        try:
            result = (*parse_config(file.config_text).values(), None)
        except ConfigError as error:
            result = (*[None] * 8, error.reason)
        expected[file.config_id] = (file.config_id, file.run_id, file.saved_at, *result)
    loaded_df = settings.load_config_files(medium.spark, medium.folder)
    assert sorted(map(tuple, loaded_df.collect())) == sorted(expected.values())


def test_upserts_latest_valid_config_regardless_of_arrival_order(odd, tmp_path):
    merged_df = settings.merge_run_settings(odd.spark, odd.folder)
    changed_df = merged_df.filter("action <> 'unchanged' OR config_id IS NOT NULL")
    assert {
        r.run_id: (r.config_id, r.action, r.total_cycles) for r in changed_df.collect()
    } == {
        1: (2, "updated", 40),
        6: (5, "updated", 9),
        17: (6, "inserted", 2),
    }
    assert merged_df.count() == odd["runs"].count() + 1

    store = SettingsStore(odd.spark, str(tmp_path))
    store.seed(odd["runs"])
    store.merge(odd["config_files"])
    store.merge(odd["config_files"].filter("config_id IN (1, 3, 4)"))
    assert_same_rows(store.compared_with(odd["runs"]), merged_df)
    reasons = store.rejected.read().select("config_id", "reason").collect()
    assert sorted(map(tuple, reasons)) == [
        (3, "bad_settings"),
        (7, "syntax"),
        (8, "syntax"),
    ]


def test_filling_null_setting_counts_as_update(spark, tmp_path):
    runs_df = table(spark, "runs", [run(1), run(2, blank_index=None)])
    base_config = {"saved_at": timestamp_at(0), "config_text": config_text()}
    store = SettingsStore(spark, str(tmp_path))
    store.seed(runs_df)
    config_files = [base_config | {"config_id": i, "run_id": i} for i in (1, 2)]
    store.merge(table(spark, "config_files", config_files))
    actions_df = store.compared_with(runs_df).select("config_id", "action")
    assert dict(actions_df.collect()) == {1: "unchanged", 2: "updated"}
