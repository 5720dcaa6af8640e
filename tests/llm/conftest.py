import os
from pathlib import Path

# Python workers import the package too; Spark hands them the variable when it starts.
ROOT = str(Path(__file__).resolve().parents[2])
os.environ["PYTHONPATH"] = os.pathsep.join(filter(None, [ROOT, os.environ.get("PYTHONPATH")]))
