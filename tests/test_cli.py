import os
import subprocess
import sys


def test_command_line_runs_a_job(data_root):
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    out = subprocess.run([sys.executable, "-m", "branchpulse", "top_branches", f"{data_root}/sf0.001",
                          "--master", "local[2]", "--rows", "5"],
                         cwd=repo, capture_output=True, text=True, timeout=600)
    assert out.returncode == 0, out.stderr[-2000:]
    assert "branch_name" in out.stdout and "mean_rating" in out.stdout


def test_command_line_rejects_unknown_job(data_root):
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    out = subprocess.run([sys.executable, "-m", "branchpulse", "no_such_job", f"{data_root}/sf0.001"],
                         cwd=repo, capture_output=True, text=True, timeout=600)
    assert out.returncode != 0 and "unknown job" in out.stderr
