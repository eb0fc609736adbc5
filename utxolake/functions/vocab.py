"""Closed vocabularies of the chain's enums, as the feed spells them and as the model does."""

from __future__ import annotations

# Transaction kinds, canonical spelling.
TX_TYPES = ["create", "mint", "script", "upgrade", "upload", "blob"]

# Transaction statuses, canonical spelling.
TX_STATUSES = [
    "pre_confirmation_failed",
    "pre_confirmation_success",
    "failed",
    "submitted",
    "squeezed_out",
    "success",
]

# Raw status text (lower-cased, blanks and underscores removed) -> canonical status.
STATUS_ALIASES = {
    "success": "success",
    "succeeded": "success",
    "failed": "failed",
    "failure": "failed",
    "submitted": "submitted",
    "squeezedout": "squeezed_out",
    "preconfirmationsuccess": "pre_confirmation_success",
    "preconfirmationfailure": "pre_confirmation_failed",
    "preconfirmationfailed": "pre_confirmation_failed",
}

# Receipt kinds: feed spelling -> canonical snake_case, in the model's order.
RECEIPT_TYPES = {
    "Call": "call",
    "Return": "return",
    "ReturnData": "return_data",
    "Panic": "panic",
    "Revert": "revert",
    "Log": "log",
    "LogData": "log_data",
    "Transfer": "transfer",
    "TransferOut": "transfer_out",
    "ScriptResult": "script_result",
    "MessageOut": "message_out",
    "Mint": "mint",
    "Burn": "burn",
}

# Raw input kinds -> the three model kinds.
INPUT_KINDS = {
    "Contract": "contract",
    "CoinSigned": "coin",
    "CoinPredicate": "coin",
    "MessageCoinSigned": "message",
    "MessageCoinPredicate": "message",
    "MessageDataSigned": "message",
    "MessageDataPredicate": "message",
}
COIN_INPUTS = ["CoinSigned", "CoinPredicate"]
MESSAGE_INPUTS = [
    "MessageCoinSigned",
    "MessageCoinPredicate",
    "MessageDataSigned",
    "MessageDataPredicate",
]
SIGNED_INPUTS = ["CoinSigned", "MessageCoinSigned", "MessageDataSigned"]
PREDICATE_INPUTS = ["CoinPredicate", "MessageCoinPredicate", "MessageDataPredicate"]

# Output kinds: feed spelling -> canonical snake_case.
OUTPUT_TYPES = {
    "Coin": "coin",
    "Contract": "contract",
    "Change": "change",
    "Variable": "variable",
    "ContractCreated": "contract_created",
}

UTXO_TYPES = ["input_contract", "input_coin", "output_coin", "output_variable", "output_change"]
UTXO_STATUSES = ["unspent", "spent"]
MESSAGE_TYPES = ["imported", "consumed"]
CONSENSUS_TYPES = ["genesis", "poa_consensus"]
POLICY_TYPES = ["tip", "witness_limit", "maturity", "max_fee"]

# Enum vocabulary of each wire-document field, by document entity.
WIRE_ENUMS: dict[tuple[str, str], list[str]] = {
    ("receipt", "type"): list(RECEIPT_TYPES.values()),
    ("utxo", "type"): UTXO_TYPES,
    ("utxo", "status"): UTXO_STATUSES,
    ("message", "type"): MESSAGE_TYPES,
    ("input", "type"): ["contract", "coin", "message"],
    ("output", "type"): list(OUTPUT_TYPES.values()),
    ("block", "consensus_type"): CONSENSUS_TYPES,
}

# VM panic reasons; a panic receipt's reason code is the position in this list.
PANIC_REASONS = [
    "UnknownPanicReason",
    "Revert",
    "OutOfGas",
    "TransactionValidity",
    "MemoryOverflow",
    "ArithmeticOverflow",
    "ContractNotFound",
    "MemoryOwnership",
    "NotEnoughBalance",
    "ExpectedInternalContext",
    "AssetIdNotFound",
    "InputNotFound",
    "OutputNotFound",
    "WitnessNotFound",
    "TransactionMaturity",
    "InvalidMetadataIdentifier",
    "MalformedCallStructure",
    "ReservedRegisterNotWritable",
    "InvalidFlags",
    "InvalidImmediateValue",
    "ExpectedCoinInput",
    "EcalError",
    "MemoryWriteOverlap",
    "ContractNotInInputs",
    "InternalBalanceOverflow",
    "ContractMaxSize",
    "ExpectedUnallocatedStack",
    "MaxStaticContractsReached",
    "TransferAmountCannotBeZero",
    "ExpectedOutputVariable",
    "ExpectedParentInternalContext",
    "PredicateReturnedNonOne",
    "ContractIdAlreadyDeployed",
    "ContractMismatch",
    "MessageDataTooLong",
    "ArithmeticError",
    "ContractInstructionNotAllowed",
    "TransferZeroCoins",
    "InvalidInstruction",
    "MemoryNotExecutable",
    "PolicyIsNotSet",
    "PolicyNotFound",
    "TooManyReceipts",
    "BalanceOverflow",
    "InvalidBlockHeight",
    "TooManySlots",
    "ExpectedNestedCaller",
    "MemoryGrowthOverlap",
    "UninitializedMemoryAccess",
    "OverridingConsensusParameters",
    "UnknownStateTransactionBytecodeRoot",
    "OverridingStateTransactionBytecode",
    "BytecodeAlreadyUploaded",
    "ThePartIsNotSequentiallyConnected",
    "BlobNotFound",
    "BlobIdAlreadyUploaded",
    "GasCostNotDefined",
    "UnsupportedCurveId",
    "UnsupportedOperationType",
    "InvalidEllipticCurvePoint",
    "InputContractDoesNotExist",
]
