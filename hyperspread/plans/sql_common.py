"""Shared pieces of the DuckDB SQL that states what the jobs return.

The statements run over the input tables registered as views under their
names; tests compare each job with its statement.
"""

# Split index lines -> distinct (nodeId, split) pairs, joined to the label table.
SPLIT_CTES = r"""
split_tokens AS (
    SELECT split, unnest(regexp_split_to_array(line, '\s+')) AS tok FROM split_lines
),
split_table AS (
    SELECT DISTINCT CAST(tok AS BIGINT) AS nodeId, split FROM split_tokens WHERE tok <> ''
),
labelled AS (
    SELECT s.nodeId, l.label, s.split FROM split_table s JOIN node_labels l ON s.nodeId = l.nodeId
),
seeds AS (
    SELECT DISTINCT l.nodeId, TRY_CAST(l.label AS INTEGER) AS target
    FROM split_table s JOIN node_labels l ON s.nodeId = l.nodeId
    WHERE s.split = 'train' AND NOT isnan(CAST(CAST(l.label AS VARCHAR) AS DOUBLE))
)"""
