"""Default rules for a new warehouse, covering English and German postings.

Terms use the syntax defined in :mod:`skilltide.functions.terms`. To use custom rules, store them
in the ``skill_rules`` and ``label_rules`` tables and load them through a ``Dataset``.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

from skilltide.rules import (
    BROAD_FIELD,
    DOMAIN,
    LabelRule,
    Rulebook,
    SkillDictionary,
    SkillRule,
    Taxonomy,
)


def _parse_names(names_csv: str) -> tuple[str, ...]:
    return tuple(" ".join(name.split()) for name in names_csv.split(","))


def _words(names_csv: str) -> tuple[str, ...]:
    """Build terms that match whole words or phrases."""
    return tuple(f"|{name}|" for name in _parse_names(names_csv))


def _build_prefix_terms(names_csv: str) -> tuple[str, ...]:
    """Build terms that match words or phrases by prefix."""
    return tuple(f"|{name}" for name in _parse_names(names_csv))


def _build_german_title_terms(prefixes: str, role: str) -> tuple[str, ...]:
    """Build terms for a compound job title: joined, spaced or hyphenated, masculine or feminine."""
    return tuple(
        f"|{prefix}{separator}{role}{suffix}|"
        for prefix in _parse_names(prefixes)
        for separator in "~-"
        for suffix in ("", "in")
    )


# Tracked skills by category, in the order they appear in a posting's skills array. Go is last
# because matching it depends on which other languages were matched.
_SKILLS = (
    (
        "language",
        "Python, Java, JavaScript, TypeScript, SQL, Rust, C++, C#, PHP, Ruby, Scala, Kotlin, "
        "Swift, R, C",
    ),
    ("cloud", "AWS, Azure, GCP"),
    (
        "data_tool",
        "Spark, Hadoop, Kafka, Airflow, dbt, Snowflake, Databricks, Redshift, BigQuery",
    ),
    ("database", "PostgreSQL, MySQL, MongoDB, Cassandra, Redis"),
    ("bi_tool", "Tableau, Power BI, Looker, Excel"),
    (
        "framework",
        "React, React Native, Angular, Vue, Django, Flask, Node.js, Spring, Express",
    ),
    ("web_tech", "HTML, CSS"),
    ("devops", "Docker, Kubernetes, Terraform, Git"),
    ("ml", "Machine Learning, TensorFlow, PyTorch"),
    ("sales_tool", "Salesforce, HubSpot, Mailchimp"),
    ("finance_tool", "QuickBooks"),
    ("erp_tool", "SAP"),
    ("design_tool", "Photoshop, Illustrator, Canva, AutoCAD"),
    ("support_tool", "Zendesk"),
    ("language", "Go"),
)

# A skill is matched by its name as a whole word, unless its terms are overridden here.
_SKILL_ALIASES = {
    "JavaScript": _words("javascript, js"),
    "C++": ("=C++",),
    "C#": ("=C#",),
    "R": (),
    "C": (),
    "AWS": _words("aws, amazon web services"),
    "GCP": _words("gcp, google cloud"),
    "Spark": _words("spark, pyspark"),
    "PostgreSQL": _words("postgres, postgresql"),
    "MongoDB": _words("mongo, mongodb"),
    "Power BI": _words("power~bi"),
    "React": (),
    "Node.js": _words("node"),
    "Spring": _words("spring~boot, spring framework"),
    "Express": _words("expressjs, express.js"),
    "HTML": _words("html, html5"),
    "CSS": _words("css, css3"),
    "Kubernetes": _words("kubernetes, k8s"),
    "Go": _words("golang"),
}

# Context checks that prevent false positives for ambiguous skill names (R&D, C-Level, Go-Live).
_GUARDS = {
    "R": {
        "guarded_term": "=|R|",
        "not_after": ("=d.", "&", "& "),
        "not_before": ("&", "%&", "+", "%+", "/@"),
    },
    "C": {
        "guarded_term": "=|C|",
        "not_after": ("&", "& "),
        "not_before": _parse_names(
            "++, #, -@, &, %&, =-arm|, =-arms|, ~level|, -~level|, ~suite|, -~suite|"
        ),
    },
    "React": {"guarded_term": "|react|", "not_before": ("~native",)},
    "Go": {
        "guarded_term": "=|Go|",
        "not_before": ("~live|", "-~live|", "%to%market", "-to-market"),
        "needs_any": _parse_names(
            """Python, Java, JavaScript, TypeScript, Rust, C++, C#, PHP, Ruby, Scala, Kotlin, Swift,
            C"""
        ),
    },
}

# Title and tag terms for each technical domain, highest priority first.
_DOMAIN_TERMS = {
    "data engineer": (
        *_words(
            """analytics engineer, big data developer, data infra, data infrastructure, data ops,
            data pipeline, data platform, dataops, etl, machine learning engineer, ml engineer"""
        ),
        *_build_prefix_terms("data engineer"),
        *(f"software engineer{separator}data|" for separator in ("", "%", ",", ",%")),
        *_build_german_title_terms("daten", "ingenieur"),
        *_build_german_title_terms("etl", "entwickler"),
    ),
    "data analyst": (
        *_words(
            """analytics manager, bi analyst, bi developer, business intelligence, data analytics,
            data science, data scientist, insights analyst, reporting analyst"""
        ),
        *_build_prefix_terms("business analyst, data analyst"),
        *_build_german_title_terms("daten", "analyst"),
        *_build_german_title_terms("daten", "analytiker"),
    ),
    "mobile": (
        *_words("flutter, kotlin developer, react native, swift developer"),
        *_build_prefix_terms(
            "android developer, ios developer, mobile developer, mobile engineer"
        ),
        *_build_german_title_terms("android, app, ios", "entwickler"),
    ),
    "frontend": (
        *_build_prefix_terms(
            """angular developer, front~end, front-end, react developer, ui developer, ui engineer,
            ui/ux engineer, vue developer, web developer"""
        ),
        *_build_german_title_terms("web", "entwickler"),
    ),
    "backend": (
        *_words("platform engineer, server-side"),
        *_build_prefix_terms("api developer, api engineer, back~end, back-end"),
    ),
    "full-stack": (
        *_build_prefix_terms("full~stack, full-stack"),
        *_build_german_title_terms("voll", "stack"),
        *_build_german_title_terms(
            """c#, c++, java, javascript, kotlin, php, python, ruby, rust, scala, software, swift,
            typescript, vollstack""",
            "entwickler",
        ),
    ),
}

# Skills used to infer the domain when the title does not match, highest priority first.
_DOMAIN_SIGNALS = {
    "data engineer": """Spark, Hadoop, Kafka, Airflow, dbt, Snowflake, Databricks, Redshift,
        BigQuery, Machine Learning, TensorFlow, PyTorch""",
    "data analyst": "Looker, Power BI, Tableau",
    "mobile": "Kotlin, React Native, Swift",
    "frontend": "Angular, CSS, HTML, React, Vue",
    "backend": "Django, Express, Flask, PHP, Spring",
}

# Title and tag terms for each broad field, highest priority first.
_FIELD_TERMS = {
    "Skilled Trades": (
        *_words(
            """bauingenieur, bauleiter, electrician, elektrik, elektriker, elektroniker, fahrer,
            hvac, kfz, mechatroniker, monteur, plumber, schädlingsbekämpfer, service technician,
            servicetechniker, techniker"""
        ),
        *_build_prefix_terms("handwerk"),
    ),
    "Healthcare": _words(
        """altenpfleger, healthcare, krankenpfleger, krankenschwester, medizinische fachangestellte,
        medizinischen fachangestellte, medizinischer fachangestellte, nurse, pflegefachkraft,
        pflegekraft, physician, physiotherapeut"""
    ),
    "Finance & Accounting": (
        *_words(
            """accountant, accounting, auditor, bilanzbuchhalter, controller, controlling,
            debitorenbuchhalter, kreditorenbuchhalter, kyc, payroll, tax, treasury"""
        ),
        *_build_prefix_terms(
            "buchhalt, finanzbuchhalt, kreditsachbearbeit, lohnbuchhalt, steuerberat, steuerfach"
        ),
    ),
    "Sales & Marketing": (
        *_words(
            """account executive, account manager, business development, content creator,
            copywriter, customer success, graphic designer, growth, influencer, key account,
            marketing, paid acquisition, paid media, paid social, sales, sdr, sea, seo,
            social media"""
        ),
        *_build_prefix_terms(
            "grafikdesigner, kundenberater, kundenbetreuung, vertrieb"
        ),
    ),
    "Administrative/Support": _words(
        """administrative assistant, assistenz, customer service, hr, human resources, kundendienst,
        kundenservice, office coordinator, office manager, personaldisponent, personalreferent,
        receptionist, sachbearbeiter, team assistant, verwaltung"""
    ),
    "Education": _words(
        "ausbilder, dozent, instructor, lehrer, professor, teacher, tutor"
    ),
    "Retail & Customer Service": (
        *_words("cashier, filiale, filialleiter, retail, shop, store manager"),
        *_build_prefix_terms("verkäufer, verkaufsberater"),
    ),
    "Hospitality & Food Service": _words(
        "barista, gastronomie, hospitality, hotel, kellner, koch, küche, restaurant"
    ),
    "Manufacturing & Logistics": (
        *_words(
            """fertigung, lager, logistics, logistik, manufacturing, montage, procurement,
            supply chain, warehouse"""
        ),
        *_build_prefix_terms("einkauf, produktion"),
    ),
    "Legal & HR": (
        *_words(
            """attorney, compliance, jurist, kanzlei, lawyer, legal, personalberater,
            personalsachbearbeiter, rechtsanwalt, recruiter, recruiting"""
        ),
        *_build_prefix_terms("ra-spezialist"),
    ),
    "IT Support & Infrastructure": (
        *_words(
            """architect, architekt, cybersecurity, cyber-security, devops, helpdesk, help desk,
            it~administrator, it-administrator, it~consultant, it-consultant, it~support,
            it-support, it system engineer, it systems engineer, network administrator,
            network engineer, network security, netzwerk, observability, qa, qualitätskontrolle,
            qualitätssicherung, quality assurance, sap, security architect, security specialist,
            service desk, systemadministrator, test automation, test engineer, tester"""
        ),
        *_build_prefix_terms("qualitätsmanag"),
    ),
    "Project & Product Management": (
        *_words("""engineering lead, head of engineering, implementierungsmanager,
            konfigurationsmanager, product manager, product owner, produktmanager, program manager,
            project lead, project manager, projektassistenz, projektleiter, scrum master, team lead,
            technical lead"""),
        *_build_prefix_terms("projektkoordinat, projektmanager"),
    ),
}

# Skills used to infer the broad field when the title does not match, highest priority first.
_FIELD_SIGNALS = {
    "Sales & Marketing": "Canva, HubSpot, Illustrator, Mailchimp, Photoshop, Salesforce",
    "Finance & Accounting": "QuickBooks",
    "Skilled Trades": "AutoCAD",
    "Administrative/Support": "Zendesk",
}

# Title and tag terms for each seniority level, highest priority first.
_SENIORITY_TERMS = {
    "student": (
        *_words("intern, internship, apprentice, working student, azubi"),
        *_build_prefix_terms("praktik, werkstudent, auszubildende"),
    ),
    "lead": _words(
        "lead, principal, head of, director, teamleiter, teamleiterin, teamleitung"
    ),
    "senior": _words("senior, sr"),
    "junior": _words(
        "junior, jr, trainee, graduate, entry~level, entry-level, berufseinsteiger"
    ),
}


def default_rules() -> Rulebook:
    """Return the built-in skill dictionary and the domain and broad field taxonomies."""
    return Rulebook(
        SkillDictionary.of(_build_skill_rules()),
        Taxonomy.of(
            DOMAIN, _build_label_rules(_DOMAIN_TERMS, _DOMAIN_SIGNALS, first_id=1)
        ),
        Taxonomy.of(
            BROAD_FIELD, _build_label_rules(_FIELD_TERMS, _FIELD_SIGNALS, first_id=1001)
        ),
    )


def build_seniority_taxonomy() -> Taxonomy:
    """Build an additional taxonomy that lets the same classifier label postings by seniority."""
    rules = _build_label_rules(_SENIORITY_TERMS, {}, first_id=2001)
    return Taxonomy.of("seniority", rules, fallback="unspecified")


def _build_skill_rules() -> Iterator[SkillRule]:
    skills = (
        (skill, category)
        for category, names in _SKILLS
        for skill in _parse_names(names)
    )
    for order, (skill, category) in enumerate(skills, start=1):
        terms = _SKILL_ALIASES.get(skill, _words(skill.lower()))
        yield SkillRule(skill, category, order, terms, **_GUARDS.get(skill, {}))


def _build_label_rules(
    terms: Mapping[str, Sequence[str]], signals: Mapping[str, str], first_id: int
) -> list[LabelRule]:
    terms_by_kind = {
        "text": terms,
        "skill": {label: _parse_names(names) for label, names in signals.items()},
    }
    entries = (
        (kind, priority, label, term)
        for kind, terms_by_label in terms_by_kind.items()
        for priority, label in enumerate(terms_by_label, start=1)
        for term in terms_by_label[label]
    )
    return [
        LabelRule(rule_id, *entry)
        for rule_id, entry in enumerate(entries, start=first_id)
    ]
