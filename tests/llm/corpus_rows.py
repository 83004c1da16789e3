"""Column lists of the tables that the corpus tests build."""

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
