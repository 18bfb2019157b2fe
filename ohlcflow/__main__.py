"""Command line: run ohlcflow jobs against a data folder.

    python -m ohlcflow prepare-features --data /landing            # written feature table
    python -m ohlcflow prepare-files --src bars.csv --dst out/      # CSV bar files -> features
    python -m ohlcflow train --data /landing                        # both production models
    python -m ohlcflow score --data /landing --out scored/          # batch scoring
    python -m ohlcflow stream --data /landing                       # streaming forecasts

On a cluster submit with spark-submit and set spark.checkpoint.dir to a shared
folder; locally ``--work`` gives the folder for a local session.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession


def _session(args) -> SparkSession:
    if args.work:
        from ohlcflow.session import local_session
        return local_session("ohlcflow", checkpoint_dir=args.work)
    return SparkSession.builder.appName("ohlcflow").getOrCreate()


def main(argv: list[str] | None = None) -> None:
    p = argparse.ArgumentParser(prog="ohlcflow")
    p.add_argument("job", choices=["prepare-features", "prepare-files", "train", "score", "train-until-yesterday",
                                   "forecast-unseen", "backtest", "walk-forward", "stream"])
    p.add_argument("--data", help="folder holding the landed tables")
    p.add_argument("--src", help="bar files for prepare-files")
    p.add_argument("--dst", help="output folder for prepare-files")
    p.add_argument("--out", help="output folder for score, forecast-unseen, backtest and walk-forward")
    p.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    p.add_argument("--work", help="local work folder (starts a local session)")
    args = p.parse_args(argv)
    spark = _session(args)
    from ohlcflow.plans import features, production, streams, walk_forward
    from ohlcflow.sources.store import write_table
    if args.job == "prepare-features":
        features.write_feature_table(spark, args.data, fmt=args.format)
    elif args.job == "prepare-files":
        features.prepare_feature_files(spark, args.src, args.dst, dst_format=args.format)
    elif args.job == "train":
        production.train_price_model(spark, args.data).count()
        production.train_direction_model(spark, args.data).count()
    elif args.job == "score":
        write_table(production.score_feature_rows(spark, args.data), args.out, args.format)
    elif args.job == "train-until-yesterday":
        production.train_models_until_yesterday(spark, args.data)
    elif args.job == "forecast-unseen":
        write_table(production.forecast_unseen_bars(spark, args.data), args.out, args.format)
    elif args.job == "walk-forward":
        write_table(walk_forward.walk_forward_forecasts(spark, args.data), args.out, args.format)
    elif args.job == "backtest":
        write_table(production.backtest(spark, args.data), args.out, args.format)
    elif args.job == "stream":
        streams.stream_forecasts(spark, args.data)


if __name__ == "__main__":
    main()
