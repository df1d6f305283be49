"""Brute-force DuckDB reference SQL for the corpus queries, assuming clean input tables."""

MAXIMAL_CONVERSATIONS = """
WITH chats AS (
    SELECT conv_id, list({'role': role, 'text': text} ORDER BY turn) AS turns,
        string_agg(
            '<|im_start|>' || role || chr(10) || text || '<|im_end|>' || chr(10), '' ORDER BY turn
        ) AS text
    FROM conversations GROUP BY conv_id
)
SELECT min(conv_id) AS conv_id, 0 AS part, len(turns)::INTEGER AS n_turns, count(*) AS n_copies,
    text
FROM chats AS chat
WHERE NOT EXISTS (
    FROM chats AS longer
    WHERE len(longer.turns) > len(chat.turns) AND longer.turns[:len(chat.turns)] = chat.turns
)
GROUP BY turns, text
"""

LARGEST_INNER_PRODUCTS = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT query.vec_id AS query_id, other.vec_id,
        list_inner_product(query.vector, other.vector)::BIGINT AS score
    FROM vectors AS query JOIN vectors AS other ON query.vec_id <> other.vec_id
    WHERE query.vec_id % 50 = 0
)
SELECT query_id,
    row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INTEGER AS rank,
    vec_id, score
FROM scores QUALIFY rank <= 5
"""
