"""Plain single-machine versions of the text measures, for comparison with the Spark operators."""

import re

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def quality(text):
    """Words, characters in words, symbols, repeated lines and words in repeated three-word windows."""
    text = text or ""
    words = WORD.findall(text)
    windows = {}
    for i in range(len(words) - 2):
        windows.setdefault(tuple(words[i:i + 3]), []).append(i)
    covered = {i + k for places in windows.values() if len(places) > 1 for i in places for k in range(3)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(covered))


def personal_data(text):
    """Exact spans of personal data as kind:start:end."""
    text, found = text or "", []

    def digits(value):
        return re.sub("[^0-9]", "", value)

    def luhn(number):
        return sum(sum(divmod(int(d) * (2 if i % 2 else 1), 10)) for i, d in enumerate(reversed(number))) % 10 == 0

    tests = [("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True),
             ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v: all(int(p) <= 255 for p in v.split("."))),
             ("card", r"[0-9]([\x20-]?[0-9])+", lambda v: 13 <= len(digits(v)) <= 19 and luhn(digits(v))),
             ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: 9 <= len(digits(v)) <= 15)]
    for kind, pattern, valid in tests:
        found += [f"{kind}:{m.start()}:{m.end()}" for m in re.finditer(pattern, text) if valid(m[0])]
    return found


def shingles(text):
    """Distinct five-word shingles of a text; all words as one when there are fewer."""
    words = WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    if not words:
        return set()
    return {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))}


def components(texts):
    """(set size, smallest linked key) per key of a dict of texts, by comparing all pairs that share a shingle."""
    sets = {k: shingles(t) for k, t in texts.items()}
    parent = {k: k for k in texts}

    def root(k):
        while parent[k] != k:
            k = parent[k]
        return k

    holders = {}
    for k, s in sets.items():
        for shingle in s:
            holders.setdefault(shingle, []).append(k)
    tried = set()
    for group in holders.values():
        for i, a in enumerate(group):
            for b in group[:i]:
                if (a, b) not in tried:
                    tried.add((a, b))
                    if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                        x, y = sorted((root(a), root(b)))
                        parent[y] = x
    return {k: (len(sets[k]), root(k)) for k in texts}


def without_repeats(texts, length=100):
    """Per document (in order of the list): bytes removed, runs removed and the bytes that are left."""
    seen, out = set(), []
    for text in texts:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - length + 1):
            string = data[i:i + length]
            if string in seen:
                gone[i:i + length] = b"\1" * length
            seen.add(string)
        runs = len([r for r in bytes(gone).split(b"\0") if r])
        out.append((sum(gone), runs, bytes(b for b, g in zip(data, gone) if not g)))
    return out
