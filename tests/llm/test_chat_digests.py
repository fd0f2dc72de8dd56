"""What is read back from formatted conversations, against plain Python on made-up turns."""

import hashlib
import random
import time

from casetrends.llm.chat import chat_digests


def test_digests_cover_all_turns_and_learned_texts(spark):
    rng = random.Random(9)
    parts = ["###", "</turn>\n", "<part>", "\\", ": ", "𝒳é", "#", " ", "ok"]
    rows = [(c, t, rng.choice(["user", "assistant", "assistant"]), "".join(rng.choices(parts, k=rng.randint(0, 9))), "x")
            for c in range(40) for t in range(rng.randint(1, 9))]
    rows += [(50, 0, None, None, "x"), (51, None, "assistant", None, "x")]
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, loss string").repartition(3)
    got = {r["conv_id"]: r for r in chat_digests(table).collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for c, r in got.items():
        own = [(role or "", text or "") for i, _, role, text, _ in rows if i == c]
        learned = "".join(text for role, text in own if role == "assistant")
        assert (r["n_turns"], r["turns_sha256"]) == (len(own), sha("".join(f"{a}\n{b}\n" for a, b in own)))
        assert (r["loss_chars"], r["loss_sha256"]) == (len(learned), sha(learned))
    assert len(got) == 42


def test_time_grows_with_the_number_of_turns(spark):
    took = []
    for turns in (5_000, 5_000, 40_000):
        table = spark.range(turns).selectExpr("1L as conv_id", "id as turn", "if(id % 2 = 0, 'user', 'assistant') as role",
                                              "repeat(concat('word', id, ' '), 12) as text")
        start = time.time()
        assert chat_digests(table).collect()[0]["n_turns"] == turns
        took.append(time.time() - start)
    assert took[2] < 16 * took[1]
