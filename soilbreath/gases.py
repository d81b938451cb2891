"""Gas reference data: column names, units and molar masses."""

from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# Litres per mole of an ideal gas at 298.15 K and 1 atm.
MOLAR_VOLUME = 24.46540369703822

# Conversion factor from each unit to mole fraction.
UNIT_SCALES = {"ppm": 1e-6, "ppb": 1e-9}

# Substrings used to infer the unit from a column name. The first match takes precedence.
UNIT_MARKERS = {"ppm": "ppm", "ppb": "ppb", "Conc": "ppm"}

# The column names under which analysers log each gas.
GAS_HEADERS = {
    "NH3": ("Ammonia / ppm (cal)", "NH3 / ppm (cal)"),
    "NO2": ("NO2 (ppb)", "Nitrogen Dioxide / ppm (cal)", "NO2 / ppm (cal)"),
    "N2O": ("Nitrous Oxide / ppm (cal)", "N2O / ppm (cal)"),
    "O3": ("Ozone / ppm (cal)", "O3 / ppm (cal)"),
    "HONO": ("HONO (ppb)",),
    "NO": ("NO Conc",),
    "NOY": ("NOY Conc",),
    "NOY-NO": ("NOY-NO Conc",),
    "CO": ("Carbon Monoxide / ppm (cal)", "CO / ppm (cal)"),
    "CO2": ("CO2 (ppm)", "Carbon Dioxide / ppm (cal)", "CO2 / ppm (cal)"),
    "CH4": ("Methane / ppm (cal)", "CH4 / ppm (cal)"),
}

# Atomic masses in g/mol. Fluxes use the mass of a single atom of the gas's reference element. This
# also applies to N2O and O3, so an N2O flux is half the mass of nitrogen emitted by the soil.
ATOM_MASSES = {"N": 14.006747, "C": 12.0111, "O": 15.99943}
GAS_ATOMS = {
    "NH3": "N",
    "NO2": "N",
    "N2O": "N",
    "O3": "O",
    "HONO": "N",
    "NO": "N",
    "NOY": "N",
    "NOY-NO": "N",
    "CO": "C",
    "CO2": "C",
    "CH4": "C",
}


class FeedChannel(NamedTuple):
    """A gas column in the live feed."""

    column: str
    gas: str
    unit: str


FEED_CHANNELS = (
    FeedChannel("nh3_ppm", "NH3", "ppm"),
    FeedChannel("n2o_ppm", "N2O", "ppm"),
    FeedChannel("o3_ppm", "O3", "ppm"),
    FeedChannel("ch4_ppm", "CH4", "ppm"),
    FeedChannel("co2_ppm", "CO2", "ppm"),
    FeedChannel("co_ppm", "CO", "ppm"),
    FeedChannel("no2_ppb", "NO2", "ppb"),
    FeedChannel("hono_ppb", "HONO", "ppb"),
    FeedChannel("no_ppm", "NO", "ppm"),
    FeedChannel("noy_ppm", "NOY", "ppm"),
    FeedChannel("noy_no_ppm", "NOY-NO", "ppm"),
)


def default_gas_headers(spark: SparkSession) -> DataFrame:
    """Return the built-in header lookup table: `header_text`, `gas`."""
    rows = [
        {"header_text": header, "gas": gas}
        for gas, headers in GAS_HEADERS.items()
        for header in headers
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows))


def default_gas_masses(spark: SparkSession) -> DataFrame:
    """Return the built-in molar mass lookup table: `gas`, `atom`, `molar_mass`."""
    rows = [
        {"gas": gas, "atom": atom, "molar_mass": ATOM_MASSES[atom]}
        for gas, atom in GAS_ATOMS.items()
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows))
