"""Chat formatting: exact round trips.  All turns here are made up."""

import hashlib
import random

from sportsframe.llm import chat_format
from tests.llm.helpers import with_clashes

SCHEMA = "conv_id long, turn long, role string, text string"
PARTS = ["[INST]", "[/INST]", "</s>", "\\", " ", "\n", "ok", "é😀", "[", "/INST]", "<"]


def test_any_text_and_role_survive():
    random.seed(1)
    turns = [(random.choice(["user", "assistant", "system", "", "a\nb", "\\n", "x</s>", "\\\\[INST]\n"]),
              "".join(random.choices(PARTS, k=random.randint(0, 8)))) for _ in range(5000)]
    parsed = chat_format.parse("".join(chat_format.render(*t) for t in turns))
    assert [t[:2] for t in parsed] == turns


def test_long_runs_of_backslashes():
    text = "\\" * 100_000
    for turn in [("user", text), ("assistant", text + "</s>"), (text + "n", text + "x")]:
        assert chat_format.parse(chat_format.render(*turn))[0][:2] == turn


def test_text_without_control_strings_is_not_changed():
    assert chat_format.render("user", "a \\ b") == "[INST] user\na \\ b [/INST]"
    assert chat_format.render("assistant", "see </s>") == " see \\</s> </s>"


def test_conversations_are_read_back_in_order(spark):
    rows = [(1, 2, "assistant", "b </s>"), (1, 1, "user", "a"), (1, 3, "assistant", None), (2, 1, None, "x"),
            (None, None, "user", "n"), (3, 1, "user", "long " * 20_000), (4, 1, "user", "r"), (4, 1, "user", "r")]
    df = with_clashes(spark.createDataFrame(rows, SCHEMA))
    formatted = chat_format.format_turns(df)
    got = {r.conv_id: r for r in chat_format.read_back(formatted).collect()}
    assert {k: r.n_turns for k, r in got.items()} == {1: 3, 2: 1, None: 1, 3: 1, 4: 2}
    sha = lambda t: hashlib.sha256(t.encode()).hexdigest()
    assert got[1].turns_sha256 == sha("user\na\nassistant\nb </s>\nassistant\n\n")
    assert (got[1].loss_chars, got[1].loss_sha256) == (6, sha("b </s>"))
    assert got[1].formatted_chars == len("[INST] user\na [/INST] b \\</s> </s>  </s>")
    assert got[2].turns_sha256 == sha("\nx\n")
    assert chat_format.read_back(chat_format.format_turns(spark.createDataFrame([], SCHEMA))).count() == 0
