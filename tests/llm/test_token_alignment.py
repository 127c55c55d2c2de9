import os
from collections import Counter, defaultdict
from hashlib import sha256
from itertools import accumulate

import pytest
import sentencepiece
import tokenizers

from lease_analytics.llm import token_alignment

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def aligned_whole(texts):
    """Groups of token ids of each text, encoded as a whole by the libraries that the files are made for."""
    first = tokenizers.Tokenizer.from_file(FILES[0])
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=FILES[1])
    own = token_alignment.Aligner(*(open(path, "rb").read() for path in FILES))
    for text in texts:
        a, b = (first.encode(" " + text, add_special_tokens=False).ids, second.encode(text)) if text else ([], [])
        parts = [own.first.decode_single_token_bytes(i) for i in a], [own.second_bytes[i] for i in b]
        if any(b"".join(p) != (" " + (text or "")).encode() for p in parts):
            yield []
            continue
        ends = [list(accumulate(map(len, p))) for p in parts]
        cuts = [0, *sorted(set(ends[0]) & set(ends[1]))]
        yield [tuple([i for i, e in zip(ids, es) if low < e <= high] for ids, es in zip((a, b), ends)) for low, high in zip(cuts, cuts[1:])]


@pytest.mark.parametrize("most_known", [token_alignment.KNOWN_PAIRS, 20, 0])
def test_equals_alignment_of_whole_texts(documents, vocabulary, rng, most_known):
    texts = [None, "", " ", "a ", "  two  spaces \n\n x", "a;\r\n  b\r", "日本語 and 😀 \u0000", "▁ mark", "ｆｕｌｌ", "<|endoftext|> <s>", "x" * 3000, "!\x1c a\x85b"]
    texts += [" ".join(rng.choices(vocabulary, k=rng.randint(1, 80))) for _ in range(20)] + ["a "]
    groups = list(aligned_whole(texts))
    links = [[(x, y) for a, b in each for x in a for y in b] for each in groups]
    counts = Counter(pair for each in links for pair in set(each))
    most = defaultdict(int)
    for (a, _), n in counts.items():
        most[a] = max(most[a], n)
    found = {r["doc_id"]: tuple(r)[1:] for r in token_alignment.agreement(documents(texts), *FILES, most_known=most_known).collect()}
    for i, (each, own) in enumerate(zip(groups, links)):
        shown = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in each)
        sizes = sum(len(a) for a, _ in each), sum(len(b) for _, b in each), len(each), len(own)
        usual = sum(counts[p] == most[p[0]] for p in own), sum(counts[p] for p in own)
        assert found[i] == (*sizes, *usual, sha256(shown.encode()).hexdigest() if each else ""), texts[i]


def test_no_rows(documents):
    assert token_alignment.agreement(documents([]), *FILES).collect() == []


def test_common_ends():
    assert token_alignment.common_ends([1, 5, 9], [1, 2, 3, 4, 6, 7, 8, 9, 12]) == [(0, 0), (2, 7)]
    assert token_alignment.common_ends([*range(1, 100)], [50, 200]) == [(49, 0)]
