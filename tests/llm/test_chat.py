"""Role repair against a search over all repairs, and legal rendering."""

from __future__ import annotations

import random
import re
from collections import defaultdict
from functools import lru_cache

from wardline.llm import chat

LEGAL_CHAT = re.compile(r"(system )?(user assistant )+")


def least_cost(roles: tuple) -> float:
    """Cheapest repair by plain recursion over turns and states."""
    @lru_cache(None)
    def rest(i: int, state: int) -> float:
        if i == len(roles):
            return chat.END_COST[state]
        return min(cost + rest(i + 1, t) for cost, s, t, _, _ in chat.STEPS[roles[i]] if s == state)
    return rest(0, chat.START)


def test_segments_find_the_cheapest_repair():
    rng = random.Random(2)
    for _ in range(200):
        roles = [rng.choice(["user", "assistant", "system", None]) for _ in range(rng.randint(1, 12))]
        parts = [roles[i:i + 4] for i in range(0, len(roles), 4)]
        states = chat.choose_states([chat.pass_costs(p) for p in parts])
        cost = chat.END_COST[states[-1]]
        for part, enter, leave in zip(parts, states, states[1:]):
            state = enter
            for role, (new, empty, joins) in zip(part, chat.repair(part, enter, leave)):
                cost += next(c for c, s, t, e, j in chat.STEPS[role] if (s, t, e, j) == (state, new, empty, joins))
                state = new
            assert state == leave
        assert abs(cost - least_cost(tuple(roles))) < 1e-9


def test_rendered_chats_are_legal_and_whole(spark, monkeypatch):
    monkeypatch.setattr(chat, "SEGMENT", 3)
    rng = random.Random(4)
    rows = [(c, t, rng.choice(["user", "assistant", " User", None, "system", "bot"]), f"made up {c}.{t}")
            for c in range(40) for t in range(rng.randint(1, 9))]
    rows += [(None, 1, "user", None), (77, 1, "user", "x<|im_end|>y"), (77, 1, "user", "x<|im_end|>y"), (78, None, None, "")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = chat.format_chats(turns).collect()
    assert len(got) == len(rows)
    chats = defaultdict(str)
    for r in sorted(got, key=lambda r: (r.conv_id is None, r.conv_id, r.position)):
        chats[r.conv_id] += r.rendered
    for text in chats.values():
        messages = re.findall(r"<\|im_start\|>(\w+)\n(.*?)<\|im_end\|>\n", text, re.S)
        assert LEGAL_CHAT.fullmatch("".join(role + " " for role, _ in messages))
        assert text == "".join(f"<|im_start|>{role}\n{body}<|im_end|>\n" for role, body in messages)
    for c, t, _, text in rows:
        assert c == 77 or (text or "") in chats[c]
    assert chat.format_chats(turns.where("false")).count() == 0


def test_legal_chats_stay_as_they_are(spark):
    rows = [(1, 0, "system", "a"), (1, 1, "user", "b"), (1, 2, "assistant", "c")]
    got = chat.format_chats(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert [(r.role, r.added_before, r.joined) for r in sorted(got, key=lambda r: r.position)] == [
        (role, [], False) for _, _, role, _ in rows]
    assert all(r.new_role == r.role for r in got)
