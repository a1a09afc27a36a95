import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, normalizers, pre_tokenizers

from shelftalk.llm import jobs
from shelftalk.llm.word_encoder import WordEncoder

# Synthetic fragments that change under case folding or Unicode composition, or merge with adjacent characters.
EDGE_CASE_FRAGMENTS = [
    "İ",
    "ß",
    "ÿ",
    "É",
    "é",
    "́",
    "Σ",
    "क़",
    "'s",
    "'T",
    "`",
    "\xa0",
    "\x1c",
    "\x85",
    "\0",
    "×",
    "µ",
]
TEXT_FRAGMENTS = [
    *EDGE_CASE_FRAGMENTS,
    *" \t\n.,!?$#)(\"'7",
    "The",
    "the",
    "WORD",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
    "日本",
]
TEXTS_STRATEGY = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=2), max_size=12).map(
        "".join
    ),
    min_size=1,
)


def load(name="word_bpe_49k.json"):
    return Tokenizer.from_file(jobs.get_tokenizer_path(name))


def assert_same_ids(encoder, tokenizer, texts, arrow_type=pa.string()):
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert (
        encoder.encode(pa.array(["sliced off", *texts], arrow_type)[1:]).to_pylist()
        == expected
    )


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_matches_tokenizer_across_cache_resets(name):
    tokenizer = load(name)
    encoder = WordEncoder(tokenizer, capacity=40)

    @given(TEXTS_STRATEGY, st.sampled_from([pa.string(), pa.large_string()]))
    @settings(max_examples=200, deadline=None)
    def check_ids_match(texts, arrow_type):
        assert_same_ids(encoder, tokenizer, texts, arrow_type)

    check_ids_match()
    assert_same_ids(
        encoder,
        tokenizer,
        [
            f"{first}{second} A{first}{second}."
            for first in TEXT_FRAGMENTS
            for second in TEXT_FRAGMENTS
        ],
    )


@pytest.mark.parametrize(
    "change",
    [
        lambda tokenizer: setattr(tokenizer, "normalizer", normalizers.NFC()),
        lambda tokenizer: setattr(
            tokenizer, "pre_tokenizer", pre_tokenizers.WhitespaceSplit()
        ),
        lambda tokenizer: tokenizer.add_special_tokens(["Stop!"]),
    ],
    ids=["keeps case", "keeps marks on words", "has a plain added token"],
)
def test_skips_word_normalization_when_it_would_change_token_ids(change):
    tokenizer = load()
    change(tokenizer)
    assert_same_ids(WordEncoder(tokenizer), tokenizer, ["Stop! stop. STOP, Été été?"])
