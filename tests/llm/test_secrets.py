"""The secret scan on kinds of credentials that neither the tables nor the made-up training texts hold."""

from __future__ import annotations

import random
import string

from wavekit.llm.secret_examples import secret_scan

# All credentials here are made up for the test.
SECRETS = {
    "gitlab": "glpat-{20}", "stripe": "STRIPE_KEY=sk_live_{24}", "slack": 'slack = "xoxb-{12}-{24}"', "sendgrid": "SENDGRID_API_KEY=SG.{22}.{43}",
    "google": "key AIza{35} here", "npm": "_authToken=npm_{36}", "plain": "smtp_pwd: {22}", "aws": "aws_secret_access_key={40}", "github": "use ghp_{36} now",
}
HARMLESS = [
    "/home/anna/pictures/summer/beach.jpg", "see https://docs.python.org/library/functions.html", "write to maria.lopez@university.example.edu", "password = enter-your-password-here",
    "Donaudampfschifffahrtsgesellschaft", "token = load_token_from_settings_file", "src/components/navigation/header_menu.js",
]


def test_other_kinds_of_credentials_are_secrets(spark, data_root, tmp_path):
    rnd = random.Random(3)
    filled = []
    for kind in SECRETS.values():
        for _ in range(10):
            parts = kind.split("{")
            filled.append(parts[0] + "".join("".join(rnd.choices(string.ascii_letters + string.digits, k=int(n))) + rest for n, rest in (p.split("}") for p in parts[1:])))
    own = spark.createDataFrame([(10**9 + i, t) for i, t in enumerate(filled + HARMLESS)], "doc_id long, text string")
    spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "text").union(own).write.parquet(f"{tmp_path}/documents.parquet")
    rows = secret_scan(spark, str(tmp_path)).collect()
    made = {r.doc_id - 10**9: r.is_secret for r in rows if r.doc_id >= 10**9}
    assert [t for i, t in enumerate(HARMLESS, len(filled)) if made[i]] == []
    missed = [t for i, t in enumerate(filled) if not made[i]]
    assert len(missed) <= len(filled) // 20, missed
    given = [r for r in rows if r.doc_id < 10**9]
    assert all(r.is_secret == r.context.startswith('token = "') for r in given)
