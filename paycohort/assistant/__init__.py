"""Answer business questions with LLM-generated SQL, behind a read-only guard."""
