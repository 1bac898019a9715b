"""DuckDB SQL reference queries that compute exact results for the vector search jobs."""

_FINITE_VECTORS = """(
  SELECT vec_id, CAST(embedding AS DOUBLE[]) AS x
  FROM embeddings
  WHERE len(embedding) = len([c FOR c IN embedding IF isfinite(c)])
)"""


def _build_brute_force_top_k_sql(
    vectors_sql: str, every: int, score: str, order: str, k: int
) -> str:
    return f"""
    SELECT query_id,
           CAST(row_number() OVER (PARTITION BY query_id ORDER BY {order}, vec_id) AS INT) AS rank,
           vec_id,
           score
    FROM (SELECT q.vec_id AS query_id, c.vec_id, {score} AS score
          FROM {vectors_sql} AS q JOIN {vectors_sql} AS c ON q.vec_id <> c.vec_id AND len(q.x) = len(c.x)
          WHERE q.vec_id % {every} = 0)
    QUALIFY rank <= {k}
    """


NEAREST_EMBEDDINGS = _build_brute_force_top_k_sql(
    f"(FROM {_FINITE_VECTORS} WHERE len([c FOR c IN x IF c <> 0]) > 0)",
    every=100,
    score="list_distance(q.x, c.x)",
    order="score",
    k=10,
)

HIGHEST_QUANTISED_PRODUCTS = _build_brute_force_top_k_sql(
    f"(SELECT vec_id, [floor(256 * c) FOR c IN x] AS x FROM {_FINITE_VECTORS})",
    every=50,
    score="CAST(list_inner_product(q.x, c.x) AS BIGINT)",
    order="score DESC",
    k=5,
)
