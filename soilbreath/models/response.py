"""Model the response of emissions to soil temperature and moisture."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from soilbreath.functions.numbers import all_equal, is_finite

# Temperature and moisture are treated as collinear when 1 - r**2 is at or below this threshold.
_COLLINEARITY_TOLERANCE = 1e-12


def fit_flux_response(chamber_emissions: DataFrame, min_points: int = 10) -> DataFrame:
    """Regress ln(mean_flux) on temperature and moisture for each gas, reporting Q10 and RMSE.

    With two predictors, the least-squares fit follows directly from the covariances, so one
    aggregation covers all gases.
    """
    temp = F.col("soil_temp_c")
    moisture = F.col("moisture_pct")
    y = F.log("mean_flux")
    var_t = F.var_pop(temp)
    var_m = F.var_pop(moisture)
    cov_tm = F.covar_pop(temp, moisture)
    cov_ty = F.covar_pop(temp, y)
    cov_my = F.covar_pop(moisture, y)

    determinant = var_t * var_m - cov_tm * cov_tm
    is_full_rank = (
        ~all_equal(temp)
        & ~all_equal(moisture)
        & (determinant > _COLLINEARITY_TOLERANCE * var_t * var_m)
    )
    temp_coef = F.try_divide(cov_ty * var_m - cov_my * cov_tm, determinant)
    moisture_coef = F.try_divide(cov_my * var_t - cov_ty * cov_tm, determinant)
    residual_variance = F.var_pop(y) - temp_coef * cov_ty - moisture_coef * cov_my
    fit_cols = {
        "intercept": F.avg(y)
        - temp_coef * F.avg(temp)
        - moisture_coef * F.avg(moisture),
        "temp_coef": temp_coef,
        "moisture_coef": moisture_coef,
        "q10": F.exp(10 * temp_coef),
        "rmse": F.sqrt(F.greatest(residual_variance, F.lit(0.0))),
    }
    return (
        chamber_emissions.filter(
            (F.col("mean_flux") > 0) & is_finite(temp) & is_finite(moisture)
        )
        .groupBy("gas")
        .agg(
            F.count("*").alias("n_points"),
            *[
                F.when(is_full_rank, value).alias(name)
                for name, value in fit_cols.items()
            ],
        )
        .filter(F.col("n_points") >= min_points)
    )
