"""Reference SQL (DuckDB dialect) for the data-management jobs, used as test oracles."""

from carebeacon.sources.schemas import FOREIGN_KEYS, NOT_NULL, PRIMARY_KEYS, SOURCE_TABLES


def _pk(table: str, key: str) -> str:
    return (f"SELECT '{table}' AS table_name, 'primary_key' AS rule, '{key}' AS column_name, "
            f"(SELECT COUNT(*) FROM (SELECT {key} FROM {table} WHERE {key} IS NOT NULL "
            f"GROUP BY {key} HAVING COUNT(*) > 1))::BIGINT AS violations")


def _nn(table: str, col: str) -> str:
    return (f"SELECT '{table}', 'not_null', '{col}', "
            f"(SELECT COUNT(*) FROM {table} WHERE {col} IS NULL)::BIGINT")


def _fk(table: str, col: str, parent: str, pcol: str) -> str:
    return (f"SELECT '{table}', 'foreign_key', '{col}', "
            f"(SELECT COUNT(*) FROM {table} c WHERE c.{col} IS NOT NULL AND NOT EXISTS "
            f"(SELECT 1 FROM {parent} p WHERE p.{pcol} = c.{col}))::BIGINT")


CONSTRAINT_VIOLATIONS_SQL = "\nUNION ALL\n".join(
    [_pk(t, PRIMARY_KEYS[t]) for t in SOURCE_TABLES]
    + [_nn(t, c) for t in SOURCE_TABLES for c in NOT_NULL[t]]
    + [_fk(*fk) for fk in FOREIGN_KEYS])

PATIENTS_WITH_NOTES_SQL = "SELECT DISTINCT patient_id FROM clinical_notes"

LOAD_NOTES_SQL = """
SELECT note_id, patient_id, encounter_id, note_date, note_type, author_role, note_text
FROM clinical_notes ORDER BY note_date DESC NULLS FIRST, note_id
"""
