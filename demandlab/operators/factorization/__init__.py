"""Second-order factorization machines (Rendle 2010) that scale to any number of users."""

from demandlab.operators.factorization.machine import BIAS, Machine, term_name
from demandlab.operators.factorization.solver import MachineSettings
from demandlab.operators.factorization.training import MachineTrainer

__all__ = ["BIAS", "Machine", "MachineSettings", "MachineTrainer", "term_name"]
