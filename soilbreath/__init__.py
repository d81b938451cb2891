"""Soil-chamber gas flux analytics on Apache Spark.

In a *run*, one analyser reads chamber positions (*samples*) in turn. One pass over them is a
*cycle*, and one sample in one cycle is a *slot*. The first minutes of a slot are *settling* time.
The *blank*, an empty chamber or a whole cycle, is the baseline subtracted from all other fluxes.
"""

__version__ = "0.1.0"
