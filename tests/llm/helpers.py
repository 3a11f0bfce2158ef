"""Small texts that tests build, and plain versions of what the operators do."""

import random
import re

ASCII_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
WORD = re.compile(r"[^\x20\x09-\x0D]+")
ALPHANUMERIC = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

# Made up for the tests: unusual white space, marks, scripts and lengths.
ODD_TEXTS = [
    None, "", " ", "\n", "\n\n", "a", "A  b\tc", "one two", "É é ß ÀÉ", " x y", "x\x0b\x0cy\x1fz", "<|endoftext|> a <|endoftext|>",
    "tail ", "tail \n", " \n \nhead", "a   b \n  c", "日本語 テキスト 日本語", "🙂 🙂🙂", "word " * 3000, "x" * 20000, "it's 3.14, isn't it?",
]


class Groups:
    """Union-find that names a group by its smallest member."""

    def __init__(self, members):
        self.parent = {m: m for m in members}

    def find(self, x):
        while self.parent[x] != x:
            x = self.parent[x]
        return x

    def link(self, a, b):
        a, b = self.find(a), self.find(b)
        self.parent[max(a, b)] = min(a, b)


def prose(seed: int, words: int, vocabulary: int = 4000) -> list[str]:
    pick = random.Random(seed)
    return [f"w{pick.randrange(vocabulary)}" for _ in range(words)]
