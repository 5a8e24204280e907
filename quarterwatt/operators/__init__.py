"""Domain logic, implemented as DataFrame transformations.

Operators are independent of input and output locations; ``quarterwatt.plans`` wires them to tables.
"""
