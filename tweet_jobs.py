"""The batch jobs from the command line, for ``spark-submit`` or ``python``.

    tweet_jobs.py lengths   INPUT... OUTPUT
    tweet_jobs.py days      INPUT... OUTPUT
    tweet_jobs.py hashtags  INPUT... OUTPUT
    tweet_jobs.py countries CODES ALIASES COUNTS... OUTPUT
    tweet_jobs.py labels    CODES ALIASES INPUT... OUTPUT
    tweet_jobs.py reports   CODES ALIASES INPUT... OUTPUT

INPUT is a tweet dump, COUNTS a result of ``hashtags``. ``labels`` counts and
labels hashtags in one run; ``reports`` makes the reports of ``lengths``,
``days``, ``hashtags`` and ``labels`` in folders of their own. The exit status
is not 0 if a job or one of its reports fails.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from tagtally.plans import jobs
from tagtally.plans.reports import tweet_reports_job

COUNTING = {"lengths": jobs.length_band_job, "days": jobs.daily_volume_job, "hashtags": jobs.popular_hashtags_job}

LABELLING = {"countries": jobs.country_label_job, "labels": jobs.hashtag_country_job, "reports": tweet_reports_job}


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", choices=[*COUNTING, *LABELLING])
    parser.add_argument("paths", nargs="+", help="inputs, then the output folder")
    args = parser.parse_args()
    *inputs, output = args.paths
    if len(inputs) < (3 if args.job in LABELLING else 1):
        parser.error("too few paths")
    spark = SparkSession.builder.appName(f"tweet-{args.job}").config("spark.ui.enabled", "false").getOrCreate()
    if args.job in LABELLING:
        codes, aliases, *inputs = inputs
        LABELLING[args.job](spark, inputs, codes, aliases, output)
    else:
        COUNTING[args.job](spark, inputs, output)
    spark.stop()


if __name__ == "__main__":
    main()
