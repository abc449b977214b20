import random

from fleetlens.streaming import corrections
from tests.builders import minutes, sample, samples


def feed(spark, folder, batches):
    """Write each batch of made-up samples as a file of its own and stream them one by one."""
    for i, rows in enumerate(batches):
        samples(spark, rows).coalesce(1).write.mode("append").parquet(f"{folder}/in")
        if i % 2:  # Stop and go on later, with what has come since.
            corrections.run_corrections(spark, f"{folder}/in", f"{folder}/periods", f"{folder}/checkpoint", max_files_per_trigger=1)
    corrections.run_corrections(spark, f"{folder}/in", f"{folder}/periods", f"{folder}/checkpoint", max_files_per_trigger=1)
    return sorted(map(tuple, corrections.current_periods(spark, f"{folder}/periods").collect()))


def test_any_order_and_split_gives_the_table_of_one_batch(spark, scratch_dir):
    rng = random.Random(6)
    rows = [sample("i-1", "CPUUtilization", minutes(5), 40.0), sample("i-1", "CPUUtilization", minutes(5), 38.0, minutes(305)),
            sample("i-1", "CPUUtilization", minutes(40), 7.0, minutes(9000))]
    rows += [sample(f"i-{rng.randint(2, 4)}", "NetworkIn", minutes(5 * rng.randint(0, 12)), float(k), minutes(60 + 7 * k)) for k in range(40)]
    once = feed(spark, f"{scratch_dir}/once", [rows])
    assert [r[3:] for r in once[:2]] == [(38.0, 40.0, True), (7.0, None, True)]
    shuffled = rng.sample(rows, len(rows)) + rows[:5]
    assert feed(spark, f"{scratch_dir}/split", [shuffled[k::4] for k in range(4)]) == once
