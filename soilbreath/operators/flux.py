"""Compute soil gas fluxes from concentrations in a flow-through chamber."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from soilbreath.scale.salting import join_catalogue

NANOGRAMS_PER_GRAM = 1e9


def attach_molar_mass(df: DataFrame, gas_masses: DataFrame) -> DataFrame:
    """Join `molar_mass` on `gas`, dropping unmatched rows."""
    return join_catalogue(df, gas_masses.select("gas", "molar_mass"), "gas")


def compute_flux(concentration: Column, molar_mass: Column) -> Column:
    """Compute flux in ng per square metre per minute, using the row's flow rate and soil area."""
    molar_flux = concentration * F.col("flow_rate") / F.col("soil_surface_area")
    return molar_flux * molar_mass * NANOGRAMS_PER_GRAM


def with_flux(df: DataFrame) -> DataFrame:
    """Replace `concentration` and `molar_mass` with the computed `flux`."""
    flux = compute_flux(F.col("concentration"), F.col("molar_mass"))
    return df.withColumn("flux", flux).drop("concentration", "molar_mass")
