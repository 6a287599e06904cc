"""Command line: ``python -m idaudit <job> <input> <output>``; every job writes its tables under the output path."""

from __future__ import annotations

import argparse
import logging
import os

from idaudit.session import build_session


def main(argv=None) -> None:
    p = argparse.ArgumentParser(prog="idaudit", description=__doc__)
    p.add_argument("--master", default=None, help="Spark master (default: from spark-submit or local)")
    sub = p.add_subparsers(dest="job", required=True)

    def job(name, help_text, *args):
        s = sub.add_parser(name, help=help_text)
        for a in args:
            s.add_argument(a)
        return s

    r = job("cross-entity-report", "plain ID report with comparison, missing and overlap tables", "folder", "out")
    r.add_argument("--id-type", default="BVN")
    r = job("private-report", "privacy-aware report: quality checks, capped combinations, detail by serial",
            "folder", "out")
    r.add_argument("--id-type", default="BVN")
    job("multi-id-report", "NIN, passport and licence detail in one bundle", "folder", "out")
    job("validity", "validity flags and summary of one table file", "path", "out")
    job("within-table-duplicates", "BVNs repeated inside each entity table", "folder", "out")
    job("hash-id-lines", "extract 11-digit IDs from text lines, hash them, overlap the parties", "folder", "out")
    job("hashed-report", "duplicate and overlap report of delivered hash files", "folder", "out")
    job("hashed-overlaps", "overlap of every discovered hash file and of the fixed four", "folder", "out")
    r = job("hash-id-files", "hash the IDs of raw ID text files (paths or a glob)", "paths", "out")
    r.add_argument("--secret-env", default=None,
                   help="name of an environment variable holding the parties' shared secret")
    r = job("venn-regions", "region counts behind two- and three-entity Venn diagrams", "folder", "out")
    r.add_argument("--id-type", default="BVN")
    job("pivot-identification", "merge first ID numbers back onto digital trustees rows", "folder", "out")
    job("inventory-export", "filtered catalogue rows as CSV", "folder", "out")
    job("inventory-explorer", "every explorer table of the catalogue", "folder", "out")
    job("profile", "variables table of one table file (sensitive columns hashed)", "path", "out")
    job("batch-profile", "variables table of every table in a folder", "folder", "out")
    job("stream-overlap", "update the hashed-file overlap from newly delivered files",
        "source", "state", "checkpoint")
    a = p.parse_args(argv)

    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    spark = build_session(master=a.master)
    from idaudit.plans import cross_entity, hashed, identity, inventory, multi_id, profile
    from idaudit.streaming import hashed_overlap

    if a.job == "cross-entity-report":
        cross_entity.write_cross_entity_report(spark, a.folder, a.out, a.id_type)
    elif a.job == "private-report":
        cross_entity.write_private_report(spark, a.folder, a.out, a.id_type)
    elif a.job == "multi-id-report":
        multi_id.write_multi_id_report(spark, a.folder, a.out)
    elif a.job == "validity":
        identity.write_validity_report(spark, a.path, a.out)
    elif a.job == "within-table-duplicates":
        identity.write_within_table_duplicates(spark, a.folder, a.out)
    elif a.job == "hash-id-lines":
        hashed.write_hashed_overlap_from_raw_lines(spark, a.folder, a.out)
    elif a.job == "hashed-report":
        hashed.write_hashed_cross_entity_report(spark, a.folder, a.out)
    elif a.job == "hashed-overlaps":
        hashed.write_hashed_overlaps(spark, a.folder, a.out)
    elif a.job == "hash-id-files":
        secret = os.environ[a.secret_env] if a.secret_env else None
        hashed.extract_and_hash_files(spark, a.paths.split(","), a.out, secret)
    elif a.job == "venn-regions":
        cross_entity.write_venn_region_report(spark, a.folder, a.out, a.id_type)
    elif a.job == "pivot-identification":
        identity.write_identification_pivot_merge(spark, a.folder, a.out)
    elif a.job == "inventory-export":
        inventory.write_filtered_export(spark, a.folder, a.out)
    elif a.job == "inventory-explorer":
        inventory.write_explorer_session(spark, a.folder, a.out)
    elif a.job == "profile":
        profile.write_table_profile(spark, a.path, a.out)
    elif a.job == "batch-profile":
        profile.write_batch_profiles(spark, a.folder, a.out)
    elif a.job == "stream-overlap":
        hashed_overlap.run_overlap_stream(spark, a.source, a.state, a.checkpoint)


if __name__ == "__main__":
    main()
