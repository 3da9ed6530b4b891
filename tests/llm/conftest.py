import os
import sys
from pathlib import Path

# Python workers import the library by name.
HERE = str(Path(__file__).resolve().parents[2])
sys.path.insert(0, HERE)
os.environ["PYTHONPATH"] = os.pathsep.join(filter(None, [HERE, os.environ.get("PYTHONPATH")]))
