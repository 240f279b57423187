"""Write small feed mirrors of made-up compounds."""

import gzip
import os

HEADER = "Compound ID\tSMILES\tStandard InChi\tStandard InChiKey"
FRONT = "data/external/frontfile"
BACK = "data/external/backfile"


def compound_lines(spec):
    """Lines for ``id:smiles`` pairs separated by spaces."""
    pairs = [item.split(":") for item in spec.split()]
    return [f"{cid}\t{smiles}\tInChI=1S/{smiles}\tKEY{cid}" for cid, smiles in pairs]


def write_file(root, path, lines):
    """A gzip file, or plain text for a name ending in ``.txt``."""
    target = os.path.join(root, path)
    os.makedirs(os.path.dirname(target), exist_ok=True)
    data = "".join(line + "\n" for line in lines).encode()
    with open(target, "wb") as file:
        file.write(data if path.endswith(".txt") else gzip.compress(data))


def write_day(root, day, spec, header=HEADER):
    path = f"{FRONT}/{day}/x.chemicals.tsv.gz"
    write_file(root, path, [header, *compound_lines(spec)])
    return path
