"""Slot filling: extract source and destination from free-text questions and replies to the bot's prompts."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoptally.functions.columns import empty_as_null, once
from hoptally.functions.text import casefold, is_stop_word
from hoptally.operators.joins import lookup_join
from hoptally.operators.ordered import OrderedGroups
from hoptally.plans.chatbot.answers import IDLE_SECONDS, TURN_ORDER, look_up_distances
from hoptally.plans.chatbot.intent import flag_distance_questions
from hoptally.sources.scratch import materialize

SLOTS = ("source", "destination")

# The bot prompts for each missing city, source first, and retries twice before giving up.
MAX_ATTEMPTS_PER_SLOT = 3

MAX_NAME_WORDS = 4

# Utterances are free text, so every quantifier is possessive or bounded. Java's regex engine would otherwise
# recurse on each repetition until the stack overflows, or take quadratic time.
_GREETING_PATTERN = (
    r"\A(?:(?:hi|hello|hey|okay|ok|sorry|please|quick (?:one|question))[,:!]? )++"
)
_SIGN_OFF_PATTERN = r"(?:[ ?!.,]|\b(?:please|thanks|thank you|today|now)\b){1,40}+\z"

# The word before a city indicates whether it is the source or the destination.
_SOURCE_KEYWORDS = ("from", "in", "at", "leaving", "departing")
_DESTINATION_KEYWORDS = ("to", "for", "reach", "towards")

# Fallback patterns for cities not in the network, tried in order. An empty group leaves its slot for replies to fill.
_NAME_CAPTURE_GROUP = "(.{0,80}?)"
_SLOT_PATTERNS = (
    (rf"\bfrom {_NAME_CAPTURE_GROUP} ?\bto {_NAME_CAPTURE_GROUP}", SLOTS),
    (rf"\bbetween {_NAME_CAPTURE_GROUP} and {_NAME_CAPTURE_GROUP}", SLOTS),
    (
        rf"\b(?:am|i'm|are) (?:in|at) {_NAME_CAPTURE_GROUP},? how far (?:away )?(?:is it to|is|to) {_NAME_CAPTURE_GROUP}",
        SLOTS,
    ),
    (rf"\bto {_NAME_CAPTURE_GROUP} from {_NAME_CAPTURE_GROUP}", SLOTS[::-1]),
    (rf"\b(?:dist\w?n[cs]e|is it) from {_NAME_CAPTURE_GROUP}()", SLOTS),
    (
        rf"\bis {_NAME_CAPTURE_GROUP} (?:far |away |many \w++ )*+from {_NAME_CAPTURE_GROUP}",
        SLOTS[::-1],
    ),
    (
        rf"\b(?:dist\w?n[cs]e|is it) {_NAME_CAPTURE_GROUP} ?\bto {_NAME_CAPTURE_GROUP}",
        SLOTS,
    ),
    (rf"\A{_NAME_CAPTURE_GROUP} to {_NAME_CAPTURE_GROUP}", SLOTS),
    (rf"\bhow far (?:away )?is (){_NAME_CAPTURE_GROUP}", SLOTS),
)
_NAME_END_LOOKAHEAD = r"(?=\z|[,?!]| (?:to|by|via|on foot|with|for|how)\b)"

_NAME_CANDIDATE_PATTERN = r"\A\p{Lu}\S++(?: \p{Lu}\S*+){0,3}+\z"
_FILLER_WORD_PATTERN = (
    r"(?i)\A(?:h+m+|u+[hm]+|wait|no|yes|ok|okay|what|help|hi|hello|cancel|stop|sorry)\z"
)


def _normalize_utterance(utterance: Column) -> Column:
    trimmed_text = F.trim(
        F.regexp_replace(F.coalesce(utterance, F.lit("")), r"\s+", " ")
    )
    return F.regexp_replace(
        trimmed_text, f"(?i){_GREETING_PATTERN}|{_SIGN_OFF_PATTERN}", ""
    )


def _extract_slots_by_pattern(text: Column) -> Column:
    """Return a struct of the `source` and `destination` captured by the first matching pattern."""
    candidates = []
    for base_pattern, slot_order in _SLOT_PATTERNS:
        pattern = f"(?isU){base_pattern}{_NAME_END_LOOKAHEAD}"
        slot_cols = [
            empty_as_null(
                F.regexp_extract(text, pattern, slot_order.index(slot) + 1)
            ).alias(slot)
            for slot in SLOTS
        ]
        candidates.append(F.when(text.rlike(pattern), F.struct(*slot_cols)))
    return F.coalesce(*candidates)


def _extract_slots_from_mentions(
    questions: DataFrame, city_lookup_df: DataFrame
) -> DataFrame:
    """Return the `mentioned` slots of each question that names two of its network's cities, in any phrasing."""
    words = F.col("words")

    def build_ngram(start: Column, length: int) -> Column:
        tokens = [F.get(words, start + offset) for offset in range(length)]
        return F.struct(
            start.alias("start"),
            (start + length).alias("end"),
            F.when(tokens[-1].isNotNull(), F.concat_ws(" ", *tokens)).alias("phrase"),
            F.coalesce(F.get(words, start - 1), F.lit("")).alias("before"),
            F.coalesce(F.get(words, start + length), F.lit("")).alias("after"),
        )

    ngrams = F.transform(
        words,
        lambda _, i: F.array(*(build_ngram(i, n + 1) for n in range(MAX_NAME_WORDS))),
    )
    name = F.rtrim("phrase", F.lit(",.:;?!"))
    candidates_df = (
        questions.select(
            "question_id", "network_id", once(F.split("text", " ")).alias("words")
        )
        .select("question_id", "network_id", F.inline(F.flatten(ngrams)))
        .withColumns({"name": name, "folded": casefold(name), "cue": F.lower("before")})
    )
    # Treat a known name next to other capitalized words as part of a longer, unknown name.
    extends_left = (
        F.col("before").rlike(r"\A\p{Lu}\p{Ll}++\z")
        & ~is_stop_word("cue")
        & ~F.col("cue").isin(*_SOURCE_KEYWORDS)
    )
    extends_right = F.col("after").rlike(r"\A\p{Lu}\p{Ll}") & (
        F.col("name") == F.col("phrase")
    )
    matched_df = lookup_join(
        candidates_df.where(~extends_left & ~extends_right),
        city_lookup_df,
        ["network_id", "folded"],
        "left_semi",
    )
    sortable_mention = F.struct("start", -F.col("end"), "end", "name", "cue")
    mentions_df = matched_df.groupBy("question_id").agg(
        F.sort_array(F.collect_list(sortable_mention)).alias("mentions")
    )

    first = F.col("mentions")[0]
    second = F.col("second")
    is_reversed = second["cue"].isin(*_SOURCE_KEYWORDS) | (
        first["cue"].isin(*_DESTINATION_KEYWORDS)
        & ~second["cue"].isin(*_DESTINATION_KEYWORDS)
    )

    def build_slots(source: Column, destination: Column) -> Column:
        return F.struct(
            source["name"].alias("source"), destination["name"].alias("destination")
        )

    slots = F.when(is_reversed, build_slots(second, first)).otherwise(
        build_slots(first, second)
    )
    pairs_df = mentions_df.withColumn(
        "second",
        F.get(
            F.filter("mentions", lambda mention: mention["start"] >= first["end"]), 0
        ),
    )
    return pairs_df.where(second.isNotNull()).select(
        "question_id", slots.alias("mentioned")
    )


def _parse_turns(questions: DataFrame, city_lookup_df: DataFrame) -> DataFrame:
    """Flag distance questions and extract their slots; set `city` on replies that name one."""
    text = F.col("text")
    is_question = F.col("is_question")
    turns_df = questions.select(
        *TURN_ORDER,
        "user_id",
        "network_id",
        "intent",
        _normalize_utterance(F.col("utterance")).alias("text"),
    )
    turns_df = flag_distance_questions(turns_df.distinct()).withColumn(
        "folded", casefold(text)
    )
    known_names_df = city_lookup_df.select(
        "folded", F.lit(True).alias("is_known")
    ).distinct()
    is_city = F.col("is_known").isNotNull() | (
        text.rlike(_NAME_CANDIDATE_PATTERN) & ~text.rlike(_FILLER_WORD_PATTERN)
    )
    turn_type_cols = {
        "is_question": F.col("asks_distance") & ~is_city,
        "city": F.when(is_city, text),
    }
    turns_df = materialize(
        lookup_join(turns_df, known_names_df, ["folded"])
        .withColumns(turn_type_cols)
        .drop("folded"),
        "utterances",
    )

    slots = F.when(
        is_question, F.coalesce("mentioned", _extract_slots_by_pattern(text))
    )
    return (
        turns_df.join(
            _extract_slots_from_mentions(turns_df.where(is_question), city_lookup_df),
            "question_id",
            "left",
        )
        .withColumn("slots", once(slots))
        .select(*TURN_ORDER, "user_id", "network_id", "is_question", "slots.*", "city")
    )


def _update_dialogue_state(state: Column, turn: Column) -> Column:
    """Apply one turn to the dialogue state. A new question, a timeout or too many attempts ends the dialogue."""
    is_within_timeout = turn["asked_at"] <= state["last_heard"] + F.lit(
        timedelta(seconds=IDLE_SECONDS)
    )
    updated_state = state.withField("last_heard", turn["asked_at"])
    next_slot_state = updated_state.withField(
        "tries_left", F.lit(MAX_ATTEMPTS_PER_SLOT)
    )
    return (
        F.when(
            (state["tries_left"] == 0) | turn["is_question"] | ~is_within_timeout,
            updated_state.withField("tries_left", F.lit(0)),
        )
        .when(
            turn["city"].isNull(),
            updated_state.withField("tries_left", state["tries_left"] - 1),
        )
        .when(
            state["source"].isNull(), next_slot_state.withField("source", turn["city"])
        )
        .otherwise(
            next_slot_state.withField(
                "destination", F.coalesce(state["destination"], turn["city"])
            )
        )
    )


def _fill_slots_from_replies(turns: DataFrame) -> DataFrame:
    """Fill the missing slots of signed-in users' questions from their subsequent turns."""
    conversation_keys = ["user_id", "network_id"]
    ordered_turns = OrderedGroups.of(
        turns.where("user_id IS NOT NULL"), conversation_keys, TURN_ORDER
    )
    numbered_df = ordered_turns.with_running_count("turn_no", F.lit(True)).rows()
    # The attempt limit bounds a dialogue's length, so each question is joined to a fixed number of later turns.
    reply_turn_numbers = F.sequence(
        F.col("turn_no") + 1, F.col("turn_no") + len(SLOTS) * MAX_ATTEMPTS_PER_SLOT
    )
    initial_state = F.struct(
        *SLOTS,
        F.col("asked_at").alias("last_heard"),
        F.lit(MAX_ATTEMPTS_PER_SLOT).alias("tries_left"),
    )
    incomplete_df = numbered_df.where(
        "is_question AND (source IS NULL OR destination IS NULL)"
    ).select(
        *conversation_keys,
        "question_id",
        initial_state.alias("opening"),
        F.explode(reply_turn_numbers).alias("turn_no"),
    )
    replies_df = numbered_df.select(
        *conversation_keys,
        "turn_no",
        F.struct("turn_no", "asked_at", "is_question", "city").alias("turn"),
    )
    return (
        incomplete_df.join(replies_df, [*conversation_keys, "turn_no"])
        .groupBy("question_id", "opening")
        .agg(F.sort_array(F.collect_list("turn")).alias("turns"))
        .select(
            "question_id",
            F.aggregate("turns", "opening", _update_dialogue_state).alias("replied"),
        )
    )


def _canonicalize_city_name(
    requests_df: DataFrame, city_lookup_df: DataFrame, slot: str
) -> DataFrame:
    """Replace the name in `slot` with the network's spelling, leaving exact matches and unknown names unchanged."""
    casefolded_df = requests_df.withColumn("folded", casefold(F.col(slot)))
    joined_df = lookup_join(casefolded_df, city_lookup_df, ["network_id", "folded"])
    canonical_name = F.when(
        ~F.array_contains("names", F.col(slot)), F.array_min("names")
    ).otherwise(F.col(slot))
    return joined_df.withColumn(slot, canonical_name).select(*requests_df.columns)


def fill_slots(questions: DataFrame, distances: DataFrame) -> DataFrame:
    """Fill the slots of each free-text distance question and look up its answer.

    `filled_from` indicates whether the cities came from the 'question' alone or also from later
    'replies'; it is null if either is still missing. Names are matched to the network's cities
    case-insensitively. Anonymous users' turns cannot be linked, so their replies are not used.
    """
    cities_df = (
        distances.select("network_id", F.explode(F.array(*SLOTS)).alias("name"))
        .where("name != ''")
        .distinct()
    )
    city_lookup_df = cities_df.groupBy(
        "network_id", casefold(F.col("name")).alias("folded")
    )
    city_lookup_df = materialize(
        city_lookup_df.agg(F.collect_list("name").alias("names")), "spellings"
    )
    turns_df = materialize(_parse_turns(questions, city_lookup_df), "turns")

    filled_from = F.expr(
        "CASE WHEN source IS NOT NULL AND destination IS NOT NULL THEN 'question'"
        " WHEN replied.source IS NOT NULL AND replied.destination IS NOT NULL THEN 'replies' END"
    )
    slot_cols = [F.coalesce(slot, f"replied.{slot}").alias(slot) for slot in SLOTS]
    requests_df = turns_df.where("is_question").join(
        _fill_slots_from_replies(turns_df), "question_id", "left"
    )
    requests_df = materialize(
        requests_df.select(
            "question_id", "network_id", *slot_cols, filled_from.alias("filled_from")
        ),
        "slots",
    )
    for slot in SLOTS:
        requests_df = _canonicalize_city_name(requests_df, city_lookup_df, slot)
    return look_up_distances(requests_df, distances)
