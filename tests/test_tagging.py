"""Tests for extracting skill tags from text."""

from __future__ import annotations

from random import Random

import pytest
from pyspark.sql.functions import col

from skilltide.functions.text import matching_text
from skilltide.operators.tagging import tag_skills
from skilltide.rules import SkillDictionary, SkillRule
from tests.support.plain import find_skills
from tests.support.texts import generate_random_texts

EXPECTED_SKILLS = {
    "Python, SQL and PySpark": ["Python", "SQL", "Spark"],
    "JavaScript only": ["JavaScript"],
    "Node.js": ["JavaScript", "Node.js"],
    "NodeJS, ReactJS": [],
    "React Native": ["React Native"],
    "React-Native": ["React"],
    "PostgreSQL, MySQL, NoSQL": ["PostgreSQL", "MySQL"],
    "GitHub and GitLab": [],
    "Spring Boot, ExpressJS": ["Spring", "Express"],
    "express delivery in spring": [],
    "C/C++ and C#": ["C++", "C#", "C"],
    "c++": [],
    "C-Level, C suite, C-1, C&A, P&C, C-arms": [],
    "(C) 2024": ["C"],
    "R&D statistics in R": ["R"],
    "R&D, R+V, B&R, i.d.R., Rückfragen, R²": [],
    "SAP R/3": ["SAP"],
    "Python & R": ["Python"],
    "golang": ["Go"],
    "Go oder Rust": ["Rust", "Go"],
    "SQL, R, Go": ["SQL", "R"],
    "Python Go-Live, Go to Market": ["Python"],
    "python go python": ["Python"],
    "Power\N{NO-BREAK SPACE}BI, k8s, HTML5, CSS3": [
        "Power BI",
        "HTML",
        "CSS",
        "Kubernetes",
    ],
    "you excel at swift replies": ["Swift", "Excel"],
    "Vue.js and Go": ["JavaScript", "Vue", "Go"],
    "Py\N{SOFT HYPHEN}thon": ["Python"],
    "Amazon Web Services, Google Cloud": ["AWS", "GCP"],
    "machine  learning": [],
    "GİT, ſql, \N{KELVIN SIGN}afka": ["SQL", "Kafka", "Git"],
    "filler " * 50_000 + "Docker": ["Docker"],
    "": [],
}


def tag_texts(spark, texts, dictionary):
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    normalized_df = df.withColumn("matching_text", matching_text(col("text")))
    return {
        row.text: row.skills for row in tag_skills(normalized_df, dictionary).collect()
    }


def test_known_cases(spark, rules):
    assert tag_texts(spark, EXPECTED_SKILLS, rules.skills) == EXPECTED_SKILLS


def test_built_in_rules_match_reference_implementation(spark, rules):
    words = [
        "R",
        "C",
        "Go",
        "go",
        "React",
        "native",
        "JS",
        "power",
        "BI",
        "rust",
        "Level",
        "live",
    ]
    separators = [
        " ",
        " ",
        "\N{NO-BREAK SPACE}",
        "&",
        "+",
        "#",
        "-",
        "/",
        "3",
        "d.",
        "ü",
        "_",
        "𝒳",
        "😀",
    ]
    texts = generate_random_texts(words + separators, 2_000, most_pieces=6)

    expected = {text: find_skills(text, rules.skills) for text in texts}
    assert tag_texts(spark, texts, rules.skills) == expected


@pytest.mark.parametrize("seed", range(3))
def test_random_rules_match_reference_implementation(spark, seed):
    rng = Random(seed)

    def generate_term() -> str:
        parts = ["a", "B", "ab", "ü", "+", ".", " ", "~a", "%b", "a~", "@"]
        body = "".join(rng.choices(parts, k=rng.randint(1, 3)))
        return rng.choice(["", "=", "|", "=|"]) + body + rng.choice(["", "|"])

    def generate_tuple(factory) -> tuple:
        return tuple(factory() for _ in range(rng.randrange(3)))

    dictionary = SkillDictionary.of(
        SkillRule(
            f"skill {i}",
            "any",
            skill_order=rng.randrange(5),
            terms=generate_tuple(generate_term),
            guarded_term=rng.choice([None, generate_term(), generate_term()]),
            not_after=generate_tuple(generate_term),
            not_before=generate_tuple(generate_term),
            needs_any=generate_tuple(lambda: f"skill {rng.randrange(30)}"),
        )
        for i in range(30)
    )
    fragments = ["a", "A", "b", "B", "ü", "Ü", "+", ".", " ", " ", "\n", "7", "٣"]
    texts = generate_random_texts(fragments, 600, seed=seed)

    assert tag_texts(spark, texts, dictionary) == {
        text: find_skills(text, dictionary) for text in texts
    }


def test_empty_dictionary_returns_no_skills(spark):
    assert tag_texts(spark, ["Python"], SkillDictionary.of([])) == {"Python": []}
