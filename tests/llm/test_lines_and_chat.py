"""Line cleaning and chat rendering, worked by hand."""

from __future__ import annotations

import random

from orderlake.llm import chat, line_quality

from .conftest import ODD_TEXTS


def test_repeated_windows_against_every_position():
    draw = random.Random(3)
    for _ in range(300):
        words = [draw.choice([b"a", b"b", b"c"]) for _ in range(draw.randint(0, 25))]
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        twice = [i for i, w in enumerate(windows) if windows.count(w) > 1]
        assert line_quality.repeated_words(words) == len({i + k for i in twice for k in range(3)})


def test_lines(make_docs):
    prose = "\n".join(f"Line{i} tells{i} of{i} {i * i} things, and{i} more." for i in range(12))
    menu = "Home | News | Sport | Weather | Mail\nAll rights reserved.\n"
    texts = [*ODD_TEXTS, menu + prose, menu * 20 + prose, prose + "\n" + prose.split("\n")[0]]
    docs = make_docs(texts).withColumnRenamed("lang", "kept")
    rows = line_quality.clean_lines(docs).orderBy("doc_id").collect()
    assert [r["kept"] for r in rows] == [False] * len(ODD_TEXTS) + [True, False, True]
    assert [r["clean_text"] for r in rows[-3:]] == [prose] * 3
    assert [r["n_words"] for r in rows[:7]] == [0, 0, 0, 1, 2, 2, 2]
    assert (rows[6]["word_chars"], rows[-3]["n_symbols"], rows[-1]["n_dup_lines"]) == (5, 4, 1)
    assert line_quality.clean_lines(docs.limit(0)).count() == 0


def test_every_participant_is_the_assistant_once(spark):
    turns = [
        (1, 0, "system", "Be kind."), (1, 2, "ann", "Hello <|im_end|>"), (1, 1, "bob", "Hi"),
        (1, 1, "bob", "Hi"), (1, 3, None, None), (1, 200, "bob", "Late"), (None, 0, "cy", "Alone"),
        (2, None, "ann", "Loose"),
    ]
    table = spark.createDataFrame([(*t, "x") for t in turns],
                                  "conv_id long, turn long, role string, text string, part string")
    rows = chat.render_perspectives(table).collect()
    found = {(r["conv_id"], r["part"] if (r["part"] or 0) >= 0 else "loose", r["participant"]): r
             for r in rows}
    assert set(found) == {(1, 0, "ann"), (1, 0, "bob"), (1, 3, "ann"), (1, 3, "bob"), (None, 0, "cy"),
                          (2, "loose", "ann")}
    silent = found[1, 3, "ann"]
    assert silent["loss_spans"] == [] and silent["rendered"] == (
        "<|im_start|>system\nBe kind.<|im_end|>\n<|im_start|>user name=bob\nLate<|im_end|>\n"
    )
    bob = found[1, 0, "bob"]
    assert bob["rendered"] == (
        "<|im_start|>system\nBe kind.<|im_end|>\n<|im_start|>assistant\nHi<|im_end|>\n"
        "<|im_start|>user name=ann\nHello < |im_end|><|im_end|>\n<|im_start|>user\n<|im_end|>\n"
    )
    for r in rows:
        if r is silent:
            continue
        learned = [r["rendered"][s["start"] : s["end"]] for s in r["loss_spans"]]
        assert learned and all(t.endswith("<|im_end|>") for t in learned)
    assert [bob["rendered"][s["start"] : s["end"]] for s in bob["loss_spans"]] == ["Hi<|im_end|>"]
    assert chat.render_perspectives(table.limit(0)).count() == 0


def test_parts_of_a_long_dialogue_join_up_to_the_whole(spark, monkeypatch):
    # Made-up turns; cy speaks once only, and instructions change on the way.
    turns = [(1, i, "ann" if i % 2 else "bob", f"Turn {i}") for i in range(1, 200)]
    turns += [(1, 0, "system", "Be kind."), (1, 70, "system", "Be brief."), (1, 5, "cy", "Hm")]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")

    def views() -> dict:
        found: dict = {}
        for r in chat.render_perspectives(table).orderBy("part").collect():
            found.setdefault(r["participant"], []).append(r)
        return found

    parts = views()
    monkeypatch.setattr(chat, "EXAMPLE_TURNS", 1000)
    whole = views()
    assert set(parts) == set(whole) == {"ann", "bob", "cy"}
    for who, (full,) in whole.items():
        assert "".join(r["rendered"][r["context_chars"] :] for r in parts[who]) == full["rendered"]
        assert sum(r["n_turns"] for r in parts[who]) == full["n_turns"] == len(turns)
        learned = [[r["rendered"][s["start"] : s["end"]] for r in rows for s in r["loss_spans"]]
                   for rows in (parts[who], [full])]
        assert learned[0] == learned[1] != []
    context = parts["cy"][2]["rendered"][: parts["cy"][2]["context_chars"]]
    assert context.startswith("<|im_start|>system\nBe kind.<|im_end|>\n<|im_start|>system\nBe brief.")
    assert [i for i in range(200) if f"Turn {i}<" in context] == list(range(112, 128))


def test_rendering_runs_no_python(spark):
    table = spark.createDataFrame([(1, 1, "a", "b")], "conv_id long, turn long, role string, text string")
    plan = chat.render_perspectives(table)._jdf.queryExecution().toString()
    assert not any(word in plan for word in ("Python", "Pandas", "Arrow"))


def test_prose_with_the_words_of_an_invitation_stays():
    for line in ("She found the catalog in the hall.", "The dialog in the film is sharp.",
                 "I read more books last year than ever."):
        assert line_quality.keeps_line(line)
    for line in ("Log in to comment.", "» Read more.", "Copyright 2026. All rights reserved."):
        assert not line_quality.keeps_line(line)
