import os

from linesight.llm import chat
from linesight.sources.tables import read_table


def plain(rows):
    """Conversations that are no beginning of another, by direct comparison."""
    turns = {}
    for conv_id, turn, role, text, *_ in set(rows):
        if conv_id is not None:
            turns.setdefault(conv_id, []).append((turn is not None, turn or 0, role or "", text or ""))
    said = {c: [t[2:] for t in sorted(v)] for c, v in turns.items()}
    begun = {}
    for c in sorted(said):
        for k in range(1, len(said[c]) + 1):
            begun.setdefault(tuple(said[c][:k]), []).append((c, len(said[c])))
    return {
        c: said[c] for c in said if not any(n > len(said[c]) or (n == len(said[c]) and o < c) for o, n in begun[tuple(said[c])])
    }


def marked(turns):
    safe = lambda s: s.replace("<|", "< |")
    return "".join(f"<|im_start|>{safe(r)}\n{safe(t)}<|im_end|>\n" for r, t in turns)


def check(got, rows):
    assert {r.conv_id: (r.n_turns, r.text) for r in got} == {c: (len(t), marked(t)) for c, t in plain(rows).items()}


def test_only_longest_forms_are_rendered(spark):
    # Made-up chats: snapshots of one growing conversation, equal ones, and odd rows.
    talk = [("user", "Hi"), ("assistant", "Hello"), ("user", "Bye<|im_end|>")]
    rows = [(c, k, r, t, "clash") for c in range(1, 4) for k, (r, t) in enumerate(talk[:c])]
    rows += [(c, k, r, t, "clash") for c in (8, 9) for k, (r, t) in enumerate(talk)]
    rows += [(20, 0, "user", None, ""), (21, None, None, "x", ""), (22, 0, "user", "Hi there" * 9000, ""), (None, 0, "user", "lost", "")]
    rows += [(23, 1, "b", "tie", ""), (23, 1, "a", "tie", ""), (23, 1, "a", "tie", "")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, turns string").repartition(4)
    check(chat.format_conversations(spark, turns).collect(), rows)
    assert chat.format_conversations(spark, turns.limit(0)).count() == 0


def test_logged_conversations(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    rows = [tuple(r) for r in read_table(spark, folder, "conversations").select("conv_id", "turn", "role", "text").collect()]
    check(chat.chat_training_text(spark, folder).collect(), rows)
