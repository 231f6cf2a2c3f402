"""Check SQL (DuckDB dialect) for code-list extraction.

These statements restate, independently of the Spark code, what the
extraction returns. Tests run them in DuckDB over the same inputs and
compare. ``LABEL_CODES_CTE`` is shared by the other check statements.
"""

# Blocks, their lines and the code/value pairs of each code list.
LABEL_CODES_CTE = r"""
label_lists(label) AS (VALUES ('I94MODE'), ('I94VISA'), ('I94ADDR'), ('I94PORT'), ('I94RES')),
label_rest AS (
    SELECT d.file_name, l.label, substr(d.text, strpos(d.text, l.label)) AS rest
    FROM label_files d, label_lists l
    WHERE strpos(d.text, l.label) > 0
),
label_blocks AS (
    SELECT file_name, label, substr(rest, 1, strpos(rest, ';') - 1) AS block
    FROM label_rest WHERE strpos(rest, ';') > 0
),
label_lines AS (
    SELECT file_name, label, unnest(string_split(block, chr(10))) AS line FROM label_blocks
),
label_line_counts AS (
    SELECT file_name, label, line, CAST(length(line) - length(replace(line, '=', '')) AS INTEGER) AS equals_count
    FROM label_lines
),
label_codes AS (
    SELECT file_name, label,
        regexp_replace(split_part(line, '=', 1), '^\s*''*\s*|\s*''*\s*$', '', 'g') AS code,
        regexp_replace(split_part(line, '=', 2), '^\s*''*\s*|\s*''*\s*$', '', 'g') AS value
    FROM label_line_counts WHERE equals_count = 1
)
"""

LABEL_CODES = "WITH " + LABEL_CODES_CTE + "SELECT file_name, label, code, value FROM label_codes"

CODE_LIST = "WITH " + LABEL_CODES_CTE + "SELECT code, value FROM label_codes WHERE label = 'I94PORT'"

LABEL_LINES_REJECTED = (
    "WITH " + LABEL_CODES_CTE + "SELECT file_name, label, line, equals_count FROM label_line_counts WHERE equals_count <> 1"
)

CODE_LIST_CONFLICTS = (
    "WITH "
    + LABEL_CODES_CTE
    + """SELECT label, code, count(DISTINCT value) AS distinct_values, count(*) AS occurrences
FROM label_codes GROUP BY label, code HAVING count(DISTINCT value) > 1"""
)
