"""Cross-calibrate the analyser fleet from the graph of side-by-side runs.

The offsets o minimize the links' squared error plus the sum of o squared. This gives the linear
system (L + I) o = b, where L is the graph Laplacian and b is each node's sum of signed median
differences (`pull`). It is solved by conjugate gradients, and the error in each offset is bounded
by the largest absolute residual.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from soilbreath.scale.components import connected_components
from soilbreath.scale.medians import exact_medians
from soilbreath.scale.salting import join_lookup
from soilbreath.scale.scratch import materialize, materialize_lookup

# Maximum consecutive iterations allowed without improving on the best residual so far.
_MAX_STALLED_ITERATIONS = 100


class ConvergenceError(ArithmeticError):
    """The solver failed to reach the tolerance, for example because a difference isn't finite."""


def build_analyser_links(aligned: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the analysers and `median` difference for each pair of runs aligned on one gas."""
    differences = aligned.selectExpr(
        "run_a", "run_b", "seq_a AS position", "difference AS value"
    )
    links = materialize(exact_medians(materialize(differences), ["run_a", "run_b"]))
    for side, other_side in ("ab", "ba"):
        analysers = runs.selectExpr(
            f"run_id AS run_{side}", f"analyser_id AS analyser_{side}"
        )
        links = join_lookup(links, analysers, [f"run_{side}"], f"run_{other_side}")
    return links.filter("analyser_a <> analyser_b")


def solve_offsets(links: DataFrame, tolerance: float = 1e-7) -> DataFrame:
    """Return each linked analyser's `offset_ppm`, link count and its component's smallest ID.

    Links are aggregated to one edge per direction and analyser pair. With the Chronopoulos-Gear
    variant, each iteration needs one join with the edges and one aggregation over the nodes.
    """
    bidirectional_expr = (
        "stack(2, analyser_a, analyser_b, median, analyser_b, analyser_a, -median)"
    )
    edges = materialize(
        links.selectExpr(f"{bidirectional_expr} AS (node, other, pull)")
        .groupBy("node", "other")
        .agg(F.count("*").alias("weight"), F.sum("pull").alias("pull"))
    )
    nodes = materialize_lookup(
        edges.groupBy("node")
        .agg(F.sum("weight").alias("n_links"), F.sum("pull").alias("residual"))
        .withColumns(dict.fromkeys(["offset_ppm", "direction", "response"], F.lit(0.0)))
    )
    residual = F.col("residual")
    preconditioned = F.col("nudge")
    matvec = F.col("reaction")
    aggregates = (
        F.max(F.abs(residual)),
        F.sum(residual * preconditioned),
        F.sum(matvec * preconditioned),
    )
    best_residual = math.inf
    n_stalled = 0
    prev_rho = math.inf
    alpha = 1.0
    while True:
        nodes = materialize_lookup(_with_preconditioned_residual(nodes, edges))
        max_residual, rho, curvature = nodes.agg(*aggregates).first()
        if max_residual is None or max_residual <= tolerance:
            break
        best_residual, n_stalled = (
            (max_residual, 0)
            if max_residual < best_residual
            else (best_residual, n_stalled + 1)
        )
        if n_stalled > _MAX_STALLED_ITERATIONS or not 0 < curvature < math.inf:
            raise ConvergenceError(f"the largest residual stays at {max_residual} ppm")
        beta = rho / prev_rho
        alpha = rho / (curvature - beta * rho / alpha)
        prev_rho = rho
        direction = preconditioned + beta * F.col("direction")
        direction_matvec = matvec + beta * F.col("response")
        nodes = nodes.select(
            "node",
            "n_links",
            (residual - alpha * direction_matvec).alias("residual"),
            (F.col("offset_ppm") + alpha * direction).alias("offset_ppm"),
            direction.alias("direction"),
            direction_matvec.alias("response"),
        )
    return nodes.join(connected_components(edges), "node").selectExpr(
        "node AS analyser_id", "component AS group_id", "n_links", "offset_ppm"
    )


def _with_preconditioned_residual(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add the Jacobi-preconditioned residual (`nudge`) and its product with L + I (`reaction`)."""
    nodes = nodes.withColumn("nudge", F.col("residual") / (F.col("n_links") + 1))
    neighbour_sums = (
        join_lookup(
            edges, nodes.selectExpr("node AS other", "nudge"), ["other"], "node"
        )
        .groupBy("node")
        .agg(F.sum(F.col("weight") * F.col("nudge")).alias("coupling"))
    )
    matvec = F.col("residual") - F.col("coupling")
    return nodes.join(neighbour_sums, "node").withColumn("reaction", matvec)
