"""Definitions of the eight run settings and parsing of the TOML config file."""

import tomllib
from typing import NamedTuple

Settings = dict[str, int | float | str]


class Setting(NamedTuple):
    """A setting's column name, type, and config file section and key."""

    column: str
    kind: type
    section: str
    key: str


SETTINGS = (
    Setting("total_cycles", int, "samples", "total_cycles"),
    Setting("samples_per_cycle", int, "samples", "samples_per_cycle"),
    Setting("minutes_per_sample", int, "samples", "minutes_per_sample"),
    Setting("discard_minutes", int, "samples", "discard_minutes"),
    Setting("flow_rate", float, "flux-calculation", "flow_rate"),
    Setting("soil_surface_area", float, "flux-calculation", "soil_surface_area"),
    Setting("blank_mode", str, "blank", "mode"),
    Setting("blank_index", int, "blank", "index"),
)
SETTING_COLUMNS = [setting.column for setting in SETTINGS]
SQL_TYPES = {int: "BIGINT", float: "DOUBLE", str: "STRING"}
SETTINGS_SCHEMA = ", ".join(f"{s.column} {SQL_TYPES[s.kind]}" for s in SETTINGS)

EXAMPLE_CONFIG = """\
[samples]
total_cycles = 22         # passes over all chambers
samples_per_cycle = 6     # chambers read in one pass, the blank among them
minutes_per_sample = 10   # time spent on each chamber
discard_minutes = 2       # time for the air to settle after a switch

[flux-calculation]
flow_rate = 0.1           # litres per minute
soil_surface_area = 0.05  # square metres

[blank]
mode = "multiplexed"      # "multiplexed": one chamber of every cycle; "single": one whole cycle
index = 1                 # which chamber or cycle, from 1
"""


class ConfigError(ValueError):
    """Raised for an invalid config. `reason` is 'syntax', 'keys', 'type' or 'bad_settings'."""

    def __init__(self, reason: str, detail: str):
        super().__init__(f"{reason}: {detail}")
        self.reason = reason


def parse_config(text: str | None) -> Settings:
    """Parse TOML into typed settings keyed by column name. Ranges are not validated here."""
    if text is None:
        raise ConfigError("syntax", "the file has no text")
    try:
        document = tomllib.loads(text)
    except (ValueError, RecursionError) as error:
        raise ConfigError("syntax", str(error)) from error

    for section in dict.fromkeys(setting.section for setting in SETTINGS):
        expected_keys = [
            setting.key for setting in SETTINGS if setting.section == section
        ]
        table = document.get(section)
        if not isinstance(table, dict) or set(table) != set(expected_keys):
            raise ConfigError(
                "keys", f"[{section}] must hold exactly {', '.join(expected_keys)}"
            )
    return {s.column: _coerce_value(s, document[s.section][s.key]) for s in SETTINGS}


def _coerce_value(setting: Setting, value: object) -> int | float | str:
    if type(value) is int:
        can_coerce = {
            int: -(2**63) <= value < 2**63,
            float: value.bit_length() < 1024,
            str: False,
        }
        is_valid = can_coerce[setting.kind]
    else:
        is_valid = type(value) is setting.kind
    if not is_valid:
        raise ConfigError(
            "type", f"{setting.key} must be of type {setting.kind.__name__}"
        )
    return setting.kind(value)
