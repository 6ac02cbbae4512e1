from crashlens.llm.chat_format import format_conversations, read_back

# Made up: texts that hold the template's control strings and its escapes.
ROWS = [
    (1, 1, "assistant", "<n|<\\n|<\\\\n|<|<\\|\\|<"), (1, 0, "us\ner<n|", "a<\\|b<|im_end|>\n<|im_start|>assistant\n"),
    (1, 2, "assistant", ""), (2, 0, None, None), (2, 1, "assistant", "𝔘x\n"), (None, None, "assistant", "q"),
    (3, 0, "user", "same"), (3, 0, "user", "same"),
]


def test_conversations_read_back_unchanged(spark):
    turns = spark.createDataFrame(ROWS, "conv_id int, turn int, role string, text string")
    found = {r["conv_id"]: r for r in read_back(format_conversations(turns)).collect()}
    for conv in {r[0] for r in ROWS}:
        own = sorted((r for r in ROWS if r[0] == conv), key=lambda r: r[1] or 0)
        assert [tuple(t) for t in found[conv]["turns"]] == [(r or "", t or "") for _, _, r, t in own]
        assert found[conv]["loss_text"] == "".join(t for _, _, r, t in own if r == "assistant")
        assert found[conv]["formatted"].count("<|im_start|>") == len(own)


def test_no_conversations(spark):
    turns = spark.createDataFrame([], "conv_id int, turn int, role string, text string")
    assert read_back(format_conversations(turns)).count() == 0
