"""Small document tables, made up for the tests: nulls, empty and long texts, ties, repeated rows and clashing columns."""

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, line int, component_id long, node string"
WORDS = [f"word{i}" for i in range(400)]


def odd_documents(spark):
    long_text = " ".join(WORDS * 60)
    passage = " ".join(WORDS[100:170])
    rows = [
        (1, " ".join(WORDS[:90]), "en", "a"),
        (2, " ".join(WORDS[:90]), "en", "a"),
        (2, " ".join(WORDS[:90]), "en", "a"),
        (3, None, None, None),
        (4, "", "en", "b"),
        (5, " \n\t ", "en", "b"),
        (6, long_text, "en", "b"),
        (7, f"first\n{passage}\nlast", None, "a"),
        (8, f"other\n{passage.upper()}\nend", "en", None),
        (None, "three short words", "de", "c"),
        (9, "naïve café 東京 🙂 <|endoftext|> a b\r\nc", "xx", "c"),
    ]
    return spark.createDataFrame([(*r, len(r[1] or ""), 1, 2, "x") for r in rows], SCHEMA)


def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)


def listed(df, *columns):
    return sorted((tuple(r) for r in df.select(*(columns or df.columns)).collect()), key=repr)
