"""Reference SQL (DuckDB dialect) for the note jobs, used as test oracles.

The default encoder is restated in SQL: lower-case, tokens are maximal runs of
Unicode letters and digits, each token adds 1 at the first byte of its MD5
digest, and the 256 counts are divided by their Euclidean length and stored as
32-bit floats.  Distances are computed in double from those floats.  Ranking
rounds distances to 12 decimals before the note_id tie-break, so equal vectors
tie whatever order the engine sums in.
"""

from carebeacon.functions.text import HOUSING_QUERY, NO_NOTES_SUMMARY, PROMPT_HEAD, PROMPT_TAIL


def _quote(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


def _chr_concat(text: str) -> str:
    """A SQL string expression equal to ``text``, line breaks included."""
    pieces = text.split("\n")
    return " || chr(10) || ".join(_quote(p) for p in pieces)


UNIQUE_NOTES_SQL = """
SELECT * FROM clinical_notes WHERE note_text IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY note_id ORDER BY created_at NULLS FIRST) = 1
"""

_TOKENS = r"regexp_extract_all(lower({text}), '[\p{{L}}\p{{N}}]+')"

NOTE_VECTORS_SQL = f"""
WITH notes AS ({UNIQUE_NOTES_SQL}),
toks AS (SELECT note_id, unnest({_TOKENS.format(text='note_text')}) AS tok FROM notes),
counts AS (SELECT note_id, CAST(('0x' || substr(md5(tok), 1, 2)) AS INTEGER) AS b, COUNT(*) AS c
           FROM toks GROUP BY 1, 2),
norms AS (SELECT note_id, sqrt(SUM(c * c)) AS n FROM counts GROUP BY 1),
vals AS (SELECT counts.note_id, map_from_entries(list(struct_pack(k := b, v := CAST(c / n AS FLOAT))))
                AS m FROM counts JOIN norms USING (note_id) GROUP BY 1)
SELECT notes.note_id, notes.patient_id, notes.note_type, notes.note_date, notes.note_text,
       notes.author_role, notes.encounter_id,
       list_transform(range(256), lambda i: COALESCE(vals.m[i], CAST(0 AS FLOAT))) AS embedding
FROM notes LEFT JOIN vals USING (note_id)
"""

EMBED_NOTES_SQL = f"SELECT note_id, embedding FROM ({NOTE_VECTORS_SQL})"

QUERY_VECTOR_SQL = f"""
WITH toks AS (SELECT unnest({_TOKENS.format(text=_quote(HOUSING_QUERY))}) AS tok),
counts AS (SELECT CAST(('0x' || substr(md5(tok), 1, 2)) AS INTEGER) AS b, COUNT(*) AS c
           FROM toks GROUP BY 1),
m AS (SELECT map_from_entries(list(struct_pack(k := b,
          v := CAST(c / (SELECT sqrt(SUM(c * c)) FROM counts) AS FLOAT)))) AS m FROM counts)
SELECT list_transform(range(256), lambda i: COALESCE(m[i], CAST(0 AS FLOAT))) AS qv FROM m
"""

_DOUBLES = "CAST({} AS DOUBLE[])"

NOTE_DISTANCES_SQL = f"""
WITH v AS ({NOTE_VECTORS_SQL}),
scored AS (
  SELECT v.*, list_inner_product({_DOUBLES.format('embedding')},
                                 {_DOUBLES.format(f'({QUERY_VECTOR_SQL})')}) AS dot,
         sqrt(list_inner_product({_DOUBLES.format('embedding')}, {_DOUBLES.format('embedding')})) AS vn,
         sqrt(list_inner_product({_DOUBLES.format(f'({QUERY_VECTOR_SQL})')},
                                 {_DOUBLES.format(f'({QUERY_VECTOR_SQL})')})) AS qn
  FROM v)
SELECT note_id, patient_id, note_type, note_date, note_text, 1 - dot / (vn * qn) AS distance
FROM scored WHERE vn > 0
"""

RETRIEVE_NOTES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY round(distance, 12), note_id) AS INTEGER) AS rank,
       note_id, patient_id, note_type, distance
FROM ({NOTE_DISTANCES_SQL})
ORDER BY rank LIMIT 5
"""

TOPK_NOTES_PER_PATIENT_SQL = f"""
SELECT patient_id, CAST(rank AS INTEGER) AS rank, note_id, distance FROM (
  SELECT *, row_number() OVER (PARTITION BY patient_id ORDER BY round(distance, 12), note_id) AS rank
  FROM ({NOTE_DISTANCES_SQL})) WHERE rank <= 10
"""

_RANKED_SQL = f"""
SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY patient_id ORDER BY round(distance, 12), note_id) AS rank
  FROM ({NOTE_DISTANCES_SQL})) WHERE rank <= 10
"""

_DATE_TEXT = ("CASE WHEN note_date IS NULL THEN '' WHEN strftime(note_date, '%f') = '000000' "
              "THEN strftime(note_date, '%Y-%m-%d %H:%M:%S') "
              "ELSE strftime(note_date, '%Y-%m-%d %H:%M:%S') || '.' || strftime(note_date, '%f') END")

SUMMARY_CONTEXT_SQL = f"""
SELECT patient_id,
  string_agg('Note Type: ' || COALESCE(note_type, '') || chr(10) || 'Date: ' || {_DATE_TEXT}
             || chr(10) || 'Content: ' || note_text, chr(10) || chr(10) ORDER BY rank) AS context,
  list(note_id ORDER BY rank) AS source_note_ids,
  CAST(COUNT(*) AS INTEGER) AS n_notes
FROM ({_RANKED_SQL}) GROUP BY patient_id
"""

SUMMARY_PROMPTS_SQL = f"""
SELECT patient_id, p AS prompt, CAST(length(p) AS INTEGER) AS prompt_chars FROM (
  SELECT patient_id, ({_chr_concat(PROMPT_HEAD)}) || context || ({_chr_concat(PROMPT_TAIL)}) AS p
  FROM ({SUMMARY_CONTEXT_SQL}))
"""

SUMMARY_FALLBACK_SQL = f"""
SELECT DISTINCT patient_id, {_quote(NO_NOTES_SUMMARY)} AS summary,
       CAST([] AS VARCHAR[]) AS source_note_ids
FROM patients
WHERE patient_id NOT IN (SELECT patient_id FROM ({NOTE_DISTANCES_SQL}))
"""
