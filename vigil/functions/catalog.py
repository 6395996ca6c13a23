"""The metric catalog: device families and the codes each derivation reads.

A metric code is ``A_B_C_D_E[.instance]``; ``A_B`` is the device family.
Codes below are full five-part metric codes.
"""

# Device families and the kind each one is routed as.
FAMILY_KINDS = {
    "101_100": "windows",
    "101_101": "linux",
    "102_101": "h3c",
    "102_102": "huawei",
    "102_103": "zte",
    "103_102": "dpi",
}

LINUX = "101_101"
WINDOWS = "101_100"
H3C = "102_101"
ZTE = "102_103"
DPI = "103_102"

# Linux memory: inputs total, available, buffers, cached; outputs used, used %, free %.
MEM_TOTAL = "101_101_104_101_101"
MEM_AVAILABLE = "101_101_104_105_105"
MEM_BUFFERS = "101_101_104_103_103"
MEM_CACHED = "101_101_104_104_104"
MEM_USED = "101_101_104_102_102"
MEM_USED_PCT = "101_101_104_109_109"
MEM_FREE_PCT = "101_101_104_110_110"

# Linux swap: total and used in; free and used % out.
SWAP_TOTAL = "101_101_105_101_101"
SWAP_USED = "101_101_105_102_102"
SWAP_FREE = "101_101_105_103_103"
SWAP_USED_PCT = "101_101_105_104_104"

# Linux network: interface count, then output code -> (input codes, divisor).
LINUX_IF_COUNT = "101_101_101_109_109"
LINUX_NET_SUMS = {
    "101_101_103_101_101": (["101_101_103_101_101"], 1048576.0),
    "101_101_103_103_103": (["101_101_103_103_103"], 1048576.0),
    "101_101_103_105_000": (["101_101_103_105_105", "101_101_103_105_106"], 1.0),
    "101_101_103_106_000": (["101_101_103_106_107", "101_101_103_106_108"], 1.0),
    "101_101_103_107_109": (["101_101_103_107_109"], 1.0),
    "101_101_103_108_110": (["101_101_103_108_110"], 1.0),
    "101_101_103_109_111": (["101_101_103_109_111"], 1.0),
    "101_101_103_110_112": (["101_101_103_110_112"], 1.0),
}

# Windows network: interface count, then output code -> divisor.
WIN_IF_COUNT = "101_100_104_101_101"
WIN_NET_SUMS = {
    "101_100_104_102_102": 1048576.0,
    "101_100_104_103_103": 1048576.0,
    "101_100_104_104_104": 1.0,
    "101_100_104_106_106": 1.0,
    "101_100_104_105_105": 1.0,
    "101_100_104_107_107": 1.0,
}

# Windows CPU and volumes.
WIN_CPU = "101_100_101_101_101"
WIN_VOLUME_LABEL = "101_100_103_103_103"
# Linux: used share of a disk in percent.
LINUX_DISK_USAGE = "101_101_107_107_107"
WIN_BLOCK_SIZE = "101_100_103_104_104"
WIN_BLOCKS = "101_100_103_105_105"
WIN_BLOCKS_USED = "101_100_103_106_106"
WIN_VOLUME_USAGE = "101_100_103_107_107"
WIN_HOST_DISK_USAGE = "101_100_103_108_108"

# Linux uptime text, e.g. '3 days, 4:05:06'.
LINUX_UPTIME = "101_101_101_106_106"

# Unit conversion (current catalog): metric -> divisor.
UNIT_DIVISORS = {
    "101_101_104_106_106": 1024.0,
    "101_101_107_104_104": 1048576.0,
    "101_101_107_105_105": 1048576.0,
    "101_101_107_106_106": 1048576.0,
}
# Older catalog: idle CPU shown as busy, 100 - value.
IDLE_CPU = "101_101_106_103_103"

# Allow-listed network-device metrics: family -> last three code parts.
DEVICE_ALLOW = {
    "102_101": ["101_101_101", "102_102_102", "102_103_103", "103_107_108", "103_109_110", "103_110_111"],
    "102_103": ["101_101_101", "101_102_102", "102_103_103", "103_107_107", "103_108_108",
                "103_109_109", "103_110_110", "103_111_111"],
    "103_102": ["101_101_101", "101_102_102", "101_103_103", "102_104_104", "102_105_105",
                "103_106_106", "103_107_107", "103_108_108", "104_109_109", "104_110_110", "104_111_111"],
}

# Port marker metrics whose instances name switch and probe ports.
PORT_MARKERS = ["102_101_103_107_108", "102_103_103_110_110", "103_102_103_106_106"]

# Byte counters turned into bit rates: counter code -> output metric.
BIT_RATE_SERIES = {
    "102_101_103_108_109": "102_101_103_104_105",
    "102_101_103_106_107": "102_101_103_105_106",
    "102_101_101_104_110": "102_101_101_104_110",
    "102_101_101_105_111": "102_101_101_105_111",
}

# Router port counters per direction: errors, unicast, multicast, broadcast.
ROUTER_COUNTERS = {
    "in": ["102_101_101_102_102", "102_101_101_102_103", "102_101_101_102_104", "102_101_101_102_105"],
    "out": ["102_101_101_103_106", "102_101_101_103_107", "102_101_101_103_108", "102_101_101_103_109"],
}

# ZTE port rates keyed by instance made of character codes.
ZTE_PORT_RATES = ["102_103_103_105_105", "102_103_103_106_106"]

# Operand ratios: name -> (operand a, operand b, form).
OPERAND_SPECS = {
    "swap_ratio": ("101_101_105_101_101", "101_101_105_102_102", "b/a"),
    "mem_used_share": ("101_101_104_101_101", "101_101_104_105_105", "1-b/a"),
    "fw_ratio": ("102_104_101_101_101", "102_104_101_101_102", "100*b/a"),
}

# Packet loss: drops over the sum of two packet counters, per interface.
PACKET_LOSS = ("101_101_103_109_111", "101_101_103_106_107", "101_101_103_106_108")

# Polled load OIDs: 1-minute and 5-minute load.
OID_LOAD_1 = ".1.3.6.1.4.1.2021.10.1.3.1"
OID_LOAD_5 = ".1.3.6.1.4.1.2021.10.1.3.2"

# Log levels, lowest rank first.
LOG_LEVELS = ["info", "debug", "notice", "warning", "err", "crit", "alert", "emerg"]

# Alarm level labels.
LEVEL_LABELS = {1: "minor", 2: "moderate", 3: "severe", 4: "disaster"}
