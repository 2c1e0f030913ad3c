from shoplens.llm.perspectives import speaker_views


def test_each_speaker_becomes_the_assistant(spark):
    # Invented dialogue for the test.
    rows = [(1, 2, "ben", "Hi Ann"), (1, 0, "system", "Be kind."), (1, 1, "ann", "Hello"), (1, 1, "ann", "Hello"),
            (1, 300, "cleo", "Late"), (2, None, None, None), (None, 0, "dan", "alone")]
    turns = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, speaker string")
    found = {(r.conv_id, r.part, r.speaker): r for r in speaker_views(turns).collect()}
    assert set(found) == {*((1, part, name) for part in (0, 1) for name in ("ann", "ben", "cleo")),
                          (2, 0, "unknown"), (None, 0, "dan")}
    ben = found[1, 0, "ben"]
    assert [tuple(m) for m in ben.messages] == [
        ("system", None, "Be kind.", False), ("user", "ann", "Hello", False), ("assistant", None, "Hi Ann", True)]
    assert "".join(s.text for s in ben.segments) == (
        "<|im_start|>system\nBe kind.<|im_end|>\n<|im_start|>user name=ann\nHello<|im_end|>\n"
        "<|im_start|>assistant\nHi Ann<|im_end|>\n")
    assert [s.text for s in ben.segments if s.trained] == ["Hi Ann<|im_end|>"]
    assert [tuple(m) for m in found[1, 1, "ben"].messages] == [("user", "cleo", "Late", False)]
    assert [tuple(m) for m in found[1, 1, "cleo"].messages] == [("assistant", None, "Late", True)]
    assert speaker_views(turns.limit(0)).count() == 0


def test_every_turn_of_the_tables_is_trained_once(spark, odd_dir):
    turns = spark.read.parquet(f"{odd_dir}/conversations.parquet")
    trained = speaker_views(turns).selectExpr("explode(messages) AS m").where("m.trained").count()
    said = turns.where("coalesce(role, '') NOT IN ('system', 'tool')").fillna({"turn": -1, "role": "unknown", "text": ""})
    assert trained == said.select("conv_id", "turn", "role", "text").distinct().count()


def test_joined_parts_of_a_long_dialogue_are_the_whole_rendering(spark):
    # Invented dialogue of 1,000 turns; one speaker falls silent early, and the system speaks twice.
    names = ["system" if i in (0, 600) else "cleo" if i == 5 else ("ann", "ben")[i % 2] for i in range(1000)]
    turns = spark.createDataFrame([(1, i, name, f"text {i}") for i, name in enumerate(names)],
                                  "conv_id long, turn long, role string, text string")
    parts = sorted(speaker_views(turns).collect(), key=lambda r: r.part)
    for speaker in ("ann", "ben", "cleo"):
        plain = "".join(
            f"<|im_start|>{'assistant' if n == speaker else n if n == 'system' else f'user name={n}'}\ntext {i}<|im_end|>\n"
            for i, n in enumerate(names))
        mine = [s for r in parts if r.speaker == speaker for s in r.segments]
        assert "".join(s.text for s in mine) == plain
        assert [s.text for s in mine if s.trained] == [f"text {i}<|im_end|>" for i, n in enumerate(names) if n == speaker]
